-- Distinct markets, distinct indicators and rows per source.
SELECT source_code,
       count(DISTINCT country_code)::BIGINT AS n_markets,
       count(DISTINCT indicator_code)::BIGINT AS n_indicators,
       count(*)::BIGINT AS n_rows
FROM market_facts
GROUP BY source_code
