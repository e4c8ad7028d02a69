-- Per source: unexplained gaps, out-of-range values and repeated keys block a load.
WITH k AS (
  SELECT source_code, country_code, indicator_code, count(*) AS n,
         count(*) FILTER (WHERE (value_pct IS NULL OR isnan(value_pct))
                            AND NOT coalesce(starts_with(extraction_note, 'not in report'), false)) AS u,
         count(*) FILTER (WHERE NOT isnan(value_pct) AND (value_pct < 0 OR value_pct > 100)) AS o
  FROM market_facts GROUP BY source_code, country_code, indicator_code)
SELECT source_code, sum(n)::BIGINT AS n_rows, sum(u)::BIGINT AS n_unexplained,
       sum(o)::BIGINT AS n_out_of_range,
       sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS n_duplicate_rows,
       (sum(u) = 0 AND sum(o) = 0 AND sum(CASE WHEN n > 1 THEN n ELSE 0 END) = 0) AS passed
FROM k GROUP BY source_code
