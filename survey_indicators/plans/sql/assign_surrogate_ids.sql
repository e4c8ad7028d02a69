-- New source codes, ranked by code, numbered after the registry's largest id.
WITH new AS (SELECT DISTINCT source_code FROM source_updates
             WHERE source_code NOT IN (SELECT source_code FROM source_registry))
SELECT source_code,
       ((SELECT coalesce(max(id), 0) FROM source_registry)
        + row_number() OVER (ORDER BY source_code))::BIGINT AS id
FROM new
