-- Missing required columns of the landed fact table, and value columns that are not numeric.
WITH req(c) AS (VALUES ('country_name'), ('country_code'), ('indicator_code'),
                       ('indicator_label'), ('respondent_type'), ('value_pct'),
                       ('global_avg_pct'), ('page_number'), ('extraction_note')),
     cols AS (SELECT column_name, data_type FROM information_schema.columns
              WHERE table_name = 'market_facts'),
     miss AS (SELECT c FROM req WHERE c NOT IN (SELECT column_name FROM cols)),
     bad AS (SELECT column_name FROM cols
             WHERE column_name IN ('value_pct', 'global_avg_pct')
               AND data_type NOT IN ('DOUBLE', 'FLOAT', 'REAL')
               AND data_type NOT LIKE 'DECIMAL%')
SELECT c AS item, 'ERROR' AS status FROM miss
UNION ALL SELECT 'columns', 'OK' WHERE NOT EXISTS (SELECT 1 FROM miss)
UNION ALL SELECT column_name, 'WARNING' FROM bad
UNION ALL SELECT 'types', 'OK' WHERE NOT EXISTS (SELECT 1 FROM bad)
