-- Report-wide figures of sources with unique codes and every value present and in 0..100,
-- with the change against the previous edition.
WITH bad AS (SELECT source_code FROM global_facts GROUP BY source_code
             HAVING count(*) > count(DISTINCT indicator_code)
                 OR count(*) FILTER (WHERE value_pct IS NULL OR isnan(value_pct)
                                        OR value_pct < 0 OR value_pct > 100) > 0)
SELECT source_code, theme, indicator_code, indicator_label, respondent_type, value_pct,
       year_prev_pct, notes,
       round(CAST(value_pct AS DECIMAL(32,15)) - CAST(year_prev_pct AS DECIMAL(32,15)), 2)::DOUBLE
         AS change_pp
FROM global_facts WHERE source_code NOT IN (SELECT source_code FROM bad)
