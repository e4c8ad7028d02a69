-- Stored report-wide figures after loading every registered source that passes its gate.
WITH ok AS (SELECT source_code FROM global_facts GROUP BY source_code
            HAVING count(*) = count(DISTINCT indicator_code)
               AND count(*) FILTER (WHERE NOT isnan(value_pct)
                                      AND (value_pct < 0 OR value_pct > 100)) = 0),
     d AS (SELECT f.*, r.id AS source_id,
                  CAST(round(CAST(CASE WHEN isnan(f.value_pct) THEN NULL ELSE f.value_pct END
                                  AS DECIMAL(32,15)), 2) AS DECIMAL(5,2)) AS v,
                  CAST(round(CAST(CASE WHEN isnan(f.year_prev_pct) THEN NULL ELSE f.year_prev_pct END
                                  AS DECIMAL(32,15)), 2) AS DECIMAL(5,2)) AS p
           FROM global_facts f JOIN source_registry r ON r.source_code = f.source_code
           WHERE f.source_code IN (SELECT source_code FROM ok))
SELECT source_id::BIGINT AS source_id, source_code, theme, indicator_code, indicator_label,
       respondent_type, v AS value_pct, p AS year_prev_pct,
       CAST(v - p AS DECIMAL(5,2)) AS change_pp, notes,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS loaded_at
FROM d
