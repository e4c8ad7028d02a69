-- Per source: markets outside the declared list and indicators no rule defines.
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
