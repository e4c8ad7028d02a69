-- Rows deviating from their benchmark by strictly more than 25 points.
SELECT source_code, country_code, indicator_code, value_pct, global_avg_pct,
       CASE WHEN value_pct > global_avg_pct THEN 'up' ELSE 'down' END AS direction,
       abs(value_pct - global_avg_pct) AS deviation_pp, 'WARNING' AS status
FROM market_facts
WHERE value_pct IS NOT NULL AND global_avg_pct IS NOT NULL
  AND NOT isnan(value_pct) AND NOT isnan(global_avg_pct)
  AND abs(value_pct - global_avg_pct) > 25
