-- Rank and percentile of each market's mean value per source and rule indicator.
WITH v AS (SELECT source_code, indicator_code, country_code,
                  avg(CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END) AS value_pct
           FROM market_facts WHERE indicator_code IN (SELECT code FROM indicator_rules)
           GROUP BY ALL HAVING value_pct IS NOT NULL)
SELECT source_code, indicator_code, country_code, value_pct,
       rank() OVER w::INTEGER AS rank,
       count(*) OVER (PARTITION BY source_code, indicator_code)::BIGINT AS n_markets,
       100.0 * (1 - percent_rank() OVER w) AS percentile
FROM v WINDOW w AS (PARTITION BY source_code, indicator_code ORDER BY value_pct DESC)
