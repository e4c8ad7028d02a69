-- Each market figure's values over its landings, one row per span with the same value.
WITH l AS (SELECT source_code, country_code, indicator_code, landed_at,
                  max(CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END) AS value_pct
           FROM market_facts GROUP BY ALL),
     p AS (SELECT *, row_number() OVER w AS n, lag(value_pct) OVER w AS before FROM l
           WINDOW w AS (PARTITION BY source_code, country_code, indicator_code ORDER BY landed_at))
SELECT source_code, country_code, indicator_code, value_pct, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY source_code, country_code, indicator_code ORDER BY landed_at) AS valid_to
FROM p WHERE n = 1 OR value_pct IS DISTINCT FROM before
