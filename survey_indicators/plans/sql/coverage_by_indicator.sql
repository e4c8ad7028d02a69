-- Per source and rule indicator: value states and how many declared markets are filled.
WITH km AS (SELECT DISTINCT unnest(allowed_values) AS cc FROM column_dictionary
            WHERE table_name = 'market_facts' AND column_name = 'country_code'),
     rc AS (SELECT DISTINCT code FROM indicator_rules),
     f AS (SELECT source_code, country_code, indicator_code,
                  value_pct IS NOT NULL AND NOT isnan(value_pct) AS filled,
                  coalesce(starts_with(extraction_note, 'not in report'), false) AS why,
                  country_code IN (SELECT cc FROM km) AS known
           FROM market_facts),
     nm AS (SELECT source_code, count(DISTINCT CASE WHEN known THEN country_code END) AS n_markets
            FROM f GROUP BY source_code),
     agg AS (SELECT source_code, indicator_code,
                    count(*) FILTER (WHERE filled) AS filled,
                    count(*) FILTER (WHERE NOT filled AND why) AS explained,
                    count(*) FILTER (WHERE NOT filled AND NOT why) AS unexplained,
                    count(DISTINCT CASE WHEN known AND filled THEN country_code END) AS markets_filled
             FROM f GROUP BY source_code, indicator_code),
     g AS (SELECT nm.source_code, rc.code AS indicator_code, coalesce(a.filled, 0) AS filled,
                  coalesce(a.explained, 0) AS explained, coalesce(a.unexplained, 0) AS unexplained,
                  nm.n_markets, coalesce(a.markets_filled, 0) AS markets_filled
           FROM nm CROSS JOIN rc
           LEFT JOIN agg a ON a.source_code = nm.source_code AND a.indicator_code = rc.code)
SELECT source_code, indicator_code, filled::BIGINT AS filled, explained::BIGINT AS explained,
       unexplained::BIGINT AS unexplained, n_markets::BIGINT AS n_markets,
       markets_filled::BIGINT AS markets_filled, (n_markets - markets_filled)::BIGINT AS missing,
       CASE WHEN n_markets - markets_filled = 0 THEN 'complete'
            WHEN markets_filled = 0 AND n_markets > 0 THEN 'empty' ELSE 'partial' END AS status
FROM g
