-- Per source and rule indicator: unexplained gaps fail, explained gaps above budget warn.
WITH s AS (SELECT DISTINCT source_code FROM market_facts),
     rc AS (SELECT DISTINCT code FROM indicator_rules),
     f AS (SELECT source_code, country_code, indicator_code,
                  value_pct IS NOT NULL AND NOT isnan(value_pct) AS filled,
                  coalesce(starts_with(extraction_note, 'not in report'), false) AS why
           FROM market_facts),
     agg AS (SELECT source_code, indicator_code,
                    count(*) FILTER (WHERE filled) AS filled,
                    count(*) FILTER (WHERE NOT filled AND why) AS explained,
                    count(*) FILTER (WHERE NOT filled AND NOT why) AS unexplained,
                    list_sort(list_distinct(list(country_code) FILTER (WHERE NOT filled AND NOT why)))
                      AS markets
             FROM f GROUP BY source_code, indicator_code),
     g AS (SELECT s.source_code, rc.code AS indicator_code,
                  coalesce(a.filled, 0) AS filled, coalesce(a.explained, 0) AS explained,
                  coalesce(a.unexplained, 0) AS unexplained,
                  coalesce(b.allowed, 0) AS allowed, coalesce(a.markets, []) AS markets
           FROM s CROSS JOIN rc
           LEFT JOIN agg a ON a.source_code = s.source_code AND a.indicator_code = rc.code
           LEFT JOIN null_budgets b ON b.indicator_code = rc.code)
SELECT source_code, indicator_code, filled::BIGINT AS filled, explained::BIGINT AS explained,
       unexplained::BIGINT AS unexplained, allowed::INTEGER AS allowed,
       CASE WHEN unexplained > 0 THEN 'ERROR' WHEN explained > allowed THEN 'WARNING' ELSE 'OK' END
         AS status,
       markets AS unexplained_markets
FROM g
