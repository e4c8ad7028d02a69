-- What the loadable sources of a year say about each market and indicator.
WITH k AS (
  SELECT source_code, country_code, indicator_code, count(*) AS n,
         max(CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END) AS v,
         bool_or((value_pct IS NULL OR isnan(value_pct))
                 AND NOT coalesce(starts_with(extraction_note, 'not in report'), false)) AS unexplained
  FROM market_facts GROUP BY ALL),
good AS (SELECT source_code FROM k GROUP BY source_code
         HAVING max(n) = 1 AND NOT bool_or(unexplained) AND NOT bool_or(coalesce(v < 0 OR v > 100, false))),
f AS (SELECT CAST(right(source_code, 4) AS INTEGER) AS survey_year, * FROM k JOIN good USING (source_code)
      WHERE regexp_matches(source_code, '_[0-9]{4}$') AND v IS NOT NULL)
SELECT survey_year, country_code, indicator_code, count(*) AS n_sources, avg(v) AS mean_pct, min(v) AS min_pct, max(v) AS max_pct,
       first(source_code ORDER BY v, source_code) AS lowest_source, first(source_code ORDER BY v DESC, source_code) AS highest_source
FROM f GROUP BY survey_year, country_code, indicator_code
