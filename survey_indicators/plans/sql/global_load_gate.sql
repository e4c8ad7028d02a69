-- Per source: repeated indicator codes and values outside 0..100 block a load.
SELECT source_code, count(*)::BIGINT AS n_rows,
       (count(*) - count(DISTINCT indicator_code))::BIGINT AS n_duplicates,
       count(*) FILTER (WHERE NOT isnan(value_pct) AND (value_pct < 0 OR value_pct > 100))::BIGINT
         AS n_out_of_range,
       count(*) FILTER (WHERE value_pct IS NULL OR isnan(value_pct))::BIGINT AS n_null,
       (count(*) = count(DISTINCT indicator_code)
        AND count(*) FILTER (WHERE NOT isnan(value_pct) AND (value_pct < 0 OR value_pct > 100)) = 0)
         AS passed
FROM global_facts GROUP BY source_code
