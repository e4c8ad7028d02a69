-- Each landed fact with its registry id and the fixed load time of the batch.
SELECT f.source_code, f.country_code, f.indicator_code,
       CASE WHEN isnan(f.value_pct) THEN NULL ELSE f.value_pct END AS value_pct,
       r.id::BIGINT AS source_id, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS loaded_at
FROM market_facts f LEFT JOIN source_registry r ON r.source_code = f.source_code
