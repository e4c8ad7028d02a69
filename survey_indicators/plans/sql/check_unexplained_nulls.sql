-- Rows missing a value without a recorded reason.
SELECT source_code, country_code, indicator_code, extraction_note, landed_at, 'ERROR' AS status
FROM market_facts
WHERE (value_pct IS NULL OR isnan(value_pct))
  AND NOT coalesce(starts_with(extraction_note, 'not in report'), false)
