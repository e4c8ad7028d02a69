-- Every row of a repeated market key; every global row but the first of its key.
SELECT 'market_facts' AS table_name, source_code, country_code AS key_a, indicator_code,
       value_pct, landed_at
FROM (SELECT *, count(*) OVER (PARTITION BY source_code, country_code, indicator_code) AS n
      FROM market_facts) WHERE n > 1
UNION ALL
SELECT 'global_facts', source_code, NULL, indicator_code, value_pct, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY source_code, indicator_code
                                   ORDER BY landed_at, value_pct NULLS FIRST) AS rn
      FROM global_facts) WHERE rn > 1
