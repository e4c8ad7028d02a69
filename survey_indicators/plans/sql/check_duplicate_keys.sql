-- Keys (source, market, indicator) that occur more than once, with their row count.
SELECT source_code, country_code, indicator_code, count(*)::BIGINT AS n_rows, 'ERROR' AS status
FROM market_facts
GROUP BY source_code, country_code, indicator_code
HAVING count(*) > 1
