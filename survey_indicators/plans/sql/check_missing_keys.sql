-- Rule indicators a source has no row for (ERROR), or one OK row per complete source.
WITH s AS (SELECT DISTINCT source_code FROM market_facts),
     rc AS (SELECT DISTINCT code FROM indicator_rules),
     miss AS (SELECT s.source_code, rc.code AS indicator_code FROM s CROSS JOIN rc
              WHERE NOT EXISTS (SELECT 1 FROM market_facts f
                                WHERE f.source_code = s.source_code AND f.indicator_code = rc.code))
SELECT source_code, indicator_code, 'ERROR' AS status FROM miss
UNION ALL
SELECT source_code, NULL, 'OK' FROM s WHERE source_code NOT IN (SELECT source_code FROM miss)
