-- Change of each report-wide figure against the previous edition, half-up on exact decimals.
SELECT source_code, indicator_code, landed_at,
       round(CAST(value_pct AS DECIMAL(32,15)) - CAST(year_prev_pct AS DECIMAL(32,15)), 2)::DOUBLE
         AS change_pp
FROM global_facts
