-- Per source and rule indicator: stated benchmarks against the rule's benchmark.
WITH f AS (SELECT source_code, indicator_code,
                  CASE WHEN isnan(global_avg_pct) THEN NULL ELSE global_avg_pct END AS b
           FROM market_facts WHERE indicator_code IN (SELECT code FROM indicator_rules)),
     agg AS (SELECT source_code, indicator_code, count(DISTINCT b) AS n, min(b) AS lo, max(b) AS hi
             FROM f GROUP BY source_code, indicator_code)
SELECT a.source_code, a.indicator_code, r.global_avg AS rule_global_avg,
       a.n::BIGINT AS n_benchmarks, a.lo AS min_benchmark, a.hi AS max_benchmark,
       CASE WHEN a.n = 1 AND a.lo = r.global_avg THEN 'OK' WHEN a.n = 0 THEN 'MISSING'
            ELSE 'WARNING' END AS status
FROM agg a JOIN indicator_rules r ON r.code = a.indicator_code
