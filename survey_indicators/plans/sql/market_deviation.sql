-- Signed deviation of each landed value from its benchmark; NaN counts as NULL.
SELECT source_code, country_code, indicator_code, landed_at,
       (CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END)
     - (CASE WHEN isnan(global_avg_pct) THEN NULL ELSE global_avg_pct END) AS deviation_pp
FROM market_facts
