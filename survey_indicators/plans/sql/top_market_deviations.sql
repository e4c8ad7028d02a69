-- Per source and rule indicator: the three markets furthest from the benchmark.
WITH f AS (SELECT source_code, country_code, indicator_code,
                  avg(CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END) AS v,
                  avg(CASE WHEN isnan(global_avg_pct) THEN NULL ELSE global_avg_pct END) AS b
           FROM market_facts WHERE indicator_code IN (SELECT code FROM indicator_rules)
           GROUP BY source_code, country_code, indicator_code),
     r AS (SELECT *, row_number() OVER (PARTITION BY source_code, indicator_code
                                        ORDER BY abs(v - b) DESC, country_code) AS rk
           FROM f WHERE v IS NOT NULL AND b IS NOT NULL)
SELECT source_code, indicator_code, rk::INTEGER AS rank, country_code, v AS value_pct,
       b AS global_avg_pct, v - b AS deviation_pp
FROM r WHERE rk <= 3
