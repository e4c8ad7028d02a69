-- One quality row per source: coverage, value states, repeated keys, outliers and the
-- errors and warnings of its findings, counted from the individual checks.
WITH findings AS (
       SELECT source_code, status FROM (
WITH s AS (SELECT DISTINCT source_code FROM market_facts),
     rc AS (SELECT DISTINCT code FROM indicator_rules),
     miss AS (SELECT s.source_code, rc.code AS indicator_code FROM s CROSS JOIN rc
              WHERE NOT EXISTS (SELECT 1 FROM market_facts f
                                WHERE f.source_code = s.source_code AND f.indicator_code = rc.code))
SELECT source_code, indicator_code, 'ERROR' AS status FROM miss
UNION ALL
SELECT source_code, NULL, 'OK' FROM s WHERE source_code NOT IN (SELECT source_code FROM miss)
       )
       UNION ALL
       SELECT source_code, status FROM (
WITH km AS (SELECT DISTINCT unnest(allowed_values) AS cc FROM column_dictionary
            WHERE table_name = 'market_facts' AND column_name = 'country_code')
SELECT source_code, 'market' AS kind, country_code AS value, count(*)::BIGINT AS n_rows,
       'WARNING' AS status
FROM market_facts WHERE country_code NOT IN (SELECT cc FROM km)
GROUP BY source_code, country_code
UNION ALL
SELECT source_code, 'indicator', indicator_code, count(*)::BIGINT, 'WARNING'
FROM market_facts WHERE indicator_code NOT IN (SELECT code FROM indicator_rules)
GROUP BY source_code, indicator_code
       )
       UNION ALL
       SELECT source_code, status FROM (
WITH s AS (SELECT DISTINCT source_code FROM market_facts),
     rc AS (SELECT DISTINCT code FROM indicator_rules),
     f AS (SELECT source_code, country_code, indicator_code,
                  value_pct IS NOT NULL AND NOT isnan(value_pct) AS filled,
                  coalesce(starts_with(extraction_note, 'not in report'), false) AS why
           FROM market_facts),
     agg AS (SELECT source_code, indicator_code,
                    count(*) FILTER (WHERE filled) AS filled,
                    count(*) FILTER (WHERE NOT filled AND why) AS explained,
                    count(*) FILTER (WHERE NOT filled AND NOT why) AS unexplained,
                    list_sort(list_distinct(list(country_code) FILTER (WHERE NOT filled AND NOT why)))
                      AS markets
             FROM f GROUP BY source_code, indicator_code),
     g AS (SELECT s.source_code, rc.code AS indicator_code,
                  coalesce(a.filled, 0) AS filled, coalesce(a.explained, 0) AS explained,
                  coalesce(a.unexplained, 0) AS unexplained,
                  coalesce(b.allowed, 0) AS allowed, coalesce(a.markets, []) AS markets
           FROM s CROSS JOIN rc
           LEFT JOIN agg a ON a.source_code = s.source_code AND a.indicator_code = rc.code
           LEFT JOIN null_budgets b ON b.indicator_code = rc.code)
SELECT source_code, indicator_code, filled::BIGINT AS filled, explained::BIGINT AS explained,
       unexplained::BIGINT AS unexplained, allowed::INTEGER AS allowed,
       CASE WHEN unexplained > 0 THEN 'ERROR' WHEN explained > allowed THEN 'WARNING' ELSE 'OK' END
         AS status,
       markets AS unexplained_markets
FROM g
       )
       UNION ALL
       SELECT source_code, status FROM (
SELECT source_code, 'value_pct' AS column_name, country_code, indicator_code,
       value_pct AS bad_value, 1::BIGINT AS n_bad, 'ERROR' AS status
FROM market_facts
WHERE NOT isnan(value_pct) AND (value_pct < 0 OR value_pct > 100)
UNION ALL
SELECT source_code, 'global_avg_pct', NULL, NULL, NULL, count(*)::BIGINT, 'ERROR'
FROM market_facts
WHERE NOT isnan(global_avg_pct) AND (global_avg_pct < 0 OR global_avg_pct > 100)
GROUP BY source_code
       )
       UNION ALL
       SELECT source_code, status FROM (
SELECT source_code, country_code, indicator_code, count(*)::BIGINT AS n_rows, 'ERROR' AS status
FROM market_facts
GROUP BY source_code, country_code, indicator_code
HAVING count(*) > 1
       )
       UNION ALL
       SELECT source_code, status FROM (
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
       )
       UNION ALL
       SELECT source_code, status FROM (
SELECT source_code, country_code, indicator_code, value_pct, global_avg_pct,
       CASE WHEN value_pct > global_avg_pct THEN 'up' ELSE 'down' END AS direction,
       abs(value_pct - global_avg_pct) AS deviation_pp, 'WARNING' AS status
FROM market_facts
WHERE value_pct IS NOT NULL AND global_avg_pct IS NOT NULL
  AND NOT isnan(value_pct) AND NOT isnan(global_avg_pct)
  AND abs(value_pct - global_avg_pct) > 25
       )),
     verdicts AS (SELECT source_code,
                         count(*) FILTER (WHERE status = 'ERROR') AS errors,
                         count(*) FILTER (WHERE status = 'WARNING') AS warnings
                  FROM findings GROUP BY source_code),
     outl AS (SELECT source_code, count(*) AS outliers FROM (
SELECT source_code, country_code, indicator_code, value_pct, global_avg_pct,
       CASE WHEN value_pct > global_avg_pct THEN 'up' ELSE 'down' END AS direction,
       abs(value_pct - global_avg_pct) AS deviation_pp, 'WARNING' AS status
FROM market_facts
WHERE value_pct IS NOT NULL AND global_avg_pct IS NOT NULL
  AND NOT isnan(value_pct) AND NOT isnan(global_avg_pct)
  AND abs(value_pct - global_avg_pct) > 25
     ) GROUP BY source_code),
     cov AS (SELECT * FROM (
WITH km AS (SELECT DISTINCT unnest(allowed_values) AS cc FROM column_dictionary
            WHERE table_name = 'market_facts' AND column_name = 'country_code'),
     rc AS (SELECT DISTINCT code FROM indicator_rules),
     f AS (SELECT *, CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END AS v,
                  coalesce(starts_with(extraction_note, 'not in report'), false) AS why
           FROM market_facts),
     s AS (
  SELECT source_code,
         count(DISTINCT CASE WHEN country_code IN (SELECT cc FROM km) THEN country_code END)
           * (SELECT count(*) FROM rc) AS expected_cells,
         count(DISTINCT CASE WHEN country_code IN (SELECT cc FROM km)
                              AND indicator_code IN (SELECT code FROM rc) AND v IS NOT NULL
                             THEN country_code || '|' || indicator_code END) AS filled_cells,
         count(*) AS n_rows,
         count(*) FILTER (WHERE v IS NULL AND why) AS explained,
         count(*) FILTER (WHERE v IS NULL AND NOT why) AS unexplained
  FROM f GROUP BY source_code)
SELECT source_code, expected_cells::BIGINT AS expected_cells, filled_cells::BIGINT AS filled_cells,
       CASE WHEN expected_cells > 0 THEN 100.0 * filled_cells / expected_cells END AS coverage_pct,
       n_rows::BIGINT AS n_rows, explained::BIGINT AS explained, unexplained::BIGINT AS unexplained
FROM s
     )),
     filled AS (SELECT source_code,
                       count(*) FILTER (WHERE value_pct IS NOT NULL AND NOT isnan(value_pct)) AS filled
                FROM market_facts GROUP BY source_code),
     dups AS (SELECT source_code, sum(n) AS duplicate_rows FROM (
                SELECT source_code, count(*) AS n FROM market_facts
                GROUP BY source_code, country_code, indicator_code HAVING count(*) > 1)
              GROUP BY source_code),
     card AS (SELECT c.source_code, c.expected_cells, c.filled_cells, c.coverage_pct,
                     f.filled, c.explained, c.unexplained,
                     coalesce(d.duplicate_rows, 0) AS duplicate_rows,
                     coalesce(o.outliers, 0) AS outliers, coalesce(v.errors, 0) AS errors,
                     coalesce(v.warnings, 0) AS warnings
              FROM cov c JOIN filled f USING (source_code)
              LEFT JOIN dups d USING (source_code) LEFT JOIN outl o USING (source_code)
              LEFT JOIN verdicts v USING (source_code))
SELECT source_code, expected_cells::BIGINT AS expected_cells, filled_cells::BIGINT AS filled_cells,
       coverage_pct, filled::BIGINT AS filled, explained::BIGINT AS explained,
       unexplained::BIGINT AS unexplained, duplicate_rows::BIGINT AS duplicate_rows,
       outliers::BIGINT AS outliers, errors::BIGINT AS errors, warnings::BIGINT AS warnings,
       errors = 0 AS ready
FROM card
