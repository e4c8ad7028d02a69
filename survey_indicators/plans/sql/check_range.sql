-- Values outside 0..100 one by one, and benchmarks outside it counted per source.
SELECT source_code, 'value_pct' AS column_name, country_code, indicator_code,
       value_pct AS bad_value, 1::BIGINT AS n_bad, 'ERROR' AS status
FROM market_facts
WHERE NOT isnan(value_pct) AND (value_pct < 0 OR value_pct > 100)
UNION ALL
SELECT source_code, 'global_avg_pct', NULL, NULL, NULL, count(*)::BIGINT, 'ERROR'
FROM market_facts
WHERE NOT isnan(global_avg_pct) AND (global_avg_pct < 0 OR global_avg_pct > 100)
GROUP BY source_code
