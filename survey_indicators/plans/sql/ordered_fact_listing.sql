-- Landed facts in publication order with a 1-based position.
WITH f AS (SELECT source_code, country_name, indicator_code, landed_at,
                  CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END AS value_pct,
                  extraction_note FROM market_facts)
SELECT row_number() OVER (ORDER BY source_code, country_name, indicator_code, landed_at,
                                   value_pct NULLS FIRST, extraction_note NULLS FIRST)::BIGINT
         AS position, *
FROM f
