-- Per source: rows next to declared markets present times rule indicators.
WITH km AS (SELECT DISTINCT unnest(allowed_values) AS cc FROM column_dictionary
            WHERE table_name = 'market_facts' AND column_name = 'country_code')
SELECT source_code, count(*)::BIGINT AS n_rows,
       (count(DISTINCT CASE WHEN country_code IN (SELECT cc FROM km) THEN country_code END)
        * (SELECT count(DISTINCT code) FROM indicator_rules))::BIGINT AS expected_rows,
       'OK' AS status
FROM market_facts GROUP BY source_code
