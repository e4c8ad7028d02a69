-- Filled, explained missing or unexplained missing, per landed row.
SELECT source_code, country_code, indicator_code, landed_at,
       CASE WHEN value_pct IS NOT NULL AND NOT isnan(value_pct) THEN 'filled'
            WHEN coalesce(starts_with(extraction_note, 'not in report'), false) THEN 'explained'
            ELSE 'unexplained' END AS state
FROM market_facts
