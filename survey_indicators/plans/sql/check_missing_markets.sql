-- Declared markets without any landed row of a source, or one OK row.
WITH declared AS (SELECT DISTINCT unnest(allowed_values) AS country_code FROM column_dictionary
                  WHERE table_name = 'market_facts' AND column_name = 'country_code'),
     missing AS (SELECT s.source_code, d.country_code
                 FROM (SELECT DISTINCT source_code FROM market_facts) s
                 CROSS JOIN (SELECT * FROM declared WHERE country_code IS NOT NULL) d
                 WHERE NOT EXISTS (SELECT 1 FROM market_facts f WHERE f.source_code = s.source_code
                                                                  AND f.country_code = d.country_code))
SELECT source_code, country_code, 'ERROR' AS status FROM missing
UNION ALL
SELECT DISTINCT source_code, NULL, 'OK' FROM market_facts
WHERE source_code NOT IN (SELECT source_code FROM missing)
