-- Registry id of every source that landed market or report-wide facts.
WITH s AS (SELECT source_code FROM market_facts UNION SELECT source_code FROM global_facts)
SELECT s.source_code, r.id::BIGINT AS source_id, r.id IS NOT NULL AS known
FROM s LEFT JOIN source_registry r ON r.source_code = s.source_code
