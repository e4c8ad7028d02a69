-- Every source loaded at each midnight after a day with new rows: each batch is gated as a whole.
WITH f AS (SELECT *, date_trunc('day', landed_at) + INTERVAL 1 DAY AS night,
                  coalesce(isnan(value_pct), true) AS missing
           FROM market_facts),
     nights AS (SELECT DISTINCT source_code, night FROM f),
     keys AS (SELECT n.source_code, n.night, f.country_code, f.indicator_code, count(*) AS n,
                     count(*) FILTER (WHERE f.missing AND NOT coalesce(starts_with(f.extraction_note, 'not in report'), false)
                                         OR NOT f.missing AND f.value_pct NOT BETWEEN 0 AND 100) AS bad
              FROM nights n JOIN f ON f.source_code = n.source_code AND f.landed_at < n.night GROUP BY ALL),
     done AS (SELECT source_code, night, sum(n) AS written FROM keys
              WHERE source_code IN (SELECT source_code FROM source_registry UNION SELECT source_code FROM source_updates)
              GROUP BY ALL HAVING max(n) = 1 AND sum(bad) = 0)
SELECT source_code, night AS load_time,
       coalesce(lag(written) OVER (PARTITION BY source_code ORDER BY night), 0)::BIGINT AS removed_rows,
       written::BIGINT AS written_rows
FROM done
