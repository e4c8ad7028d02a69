-- Per source and consistency rule: violations per market, else one ok or cannot_check row.
WITH v AS (SELECT source_code, country_code, indicator_code,
                  avg(CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END) AS v
           FROM market_facts GROUP BY ALL HAVING v IS NOT NULL),
     s AS (SELECT DISTINCT source_code FROM market_facts),
     pairs AS (SELECT a.source_code, r.indicator_a, r.op, r.indicator_b, a.country_code,
                      a.v AS value_a, b.v AS value_b
               FROM consistency_rules r
               JOIN v a ON a.indicator_code = r.indicator_a
               JOIN v b ON b.indicator_code = r.indicator_b AND b.source_code = a.source_code
                       AND b.country_code = a.country_code),
     viol AS (SELECT * FROM pairs WHERE (op = '>' AND value_a <= value_b)
                                     OR (op = '<' AND value_a >= value_b)),
     per AS (SELECT s.source_code, r.indicator_a, r.op, r.indicator_b,
                    EXISTS (SELECT 1 FROM v WHERE v.source_code = s.source_code
                            AND v.indicator_code = r.indicator_a) AS has_a,
                    EXISTS (SELECT 1 FROM v WHERE v.source_code = s.source_code
                            AND v.indicator_code = r.indicator_b) AS has_b,
                    (SELECT count(*) FROM viol x WHERE x.source_code = s.source_code
                       AND x.indicator_a = r.indicator_a AND x.op = r.op
                       AND x.indicator_b = r.indicator_b) AS n_viol
             FROM s CROSS JOIN consistency_rules r)
SELECT source_code, indicator_a, op, indicator_b, 'violation' AS kind, country_code,
       value_a, value_b, 'WARNING' AS status FROM viol
UNION ALL
SELECT source_code, indicator_a, op, indicator_b,
       CASE WHEN has_a AND has_b THEN 'ok' ELSE 'cannot_check' END, NULL, NULL, NULL,
       CASE WHEN has_a AND has_b THEN 'OK' ELSE 'WARNING' END
FROM per WHERE NOT (has_a AND has_b) OR n_viol = 0
