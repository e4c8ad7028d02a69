-- The benchmark that most rows of an edition state, against the edition before.
WITH f AS (SELECT regexp_extract(source_code, '^(.*)_([0-9]{4})$', 1) AS series,
                  regexp_extract(source_code, '^(.*)_([0-9]{4})$', 2)::INTEGER AS survey_year, indicator_code,
                  CASE WHEN isnan(global_avg_pct) THEN NULL ELSE global_avg_pct END AS b
           FROM market_facts WHERE regexp_matches(source_code, '_[0-9]{4}$')),
     votes AS (SELECT series, survey_year, indicator_code, b, count(*) AS n FROM f WHERE b IS NOT NULL GROUP BY ALL),
     won AS (SELECT series, survey_year, indicator_code, b FROM votes
             QUALIFY row_number() OVER (PARTITION BY series, survey_year, indicator_code ORDER BY n DESC, b) = 1)
SELECT w.series, w.survey_year, w.indicator_code, w.b AS benchmark_pct, p.prev_year, v.b AS prev_benchmark_pct,
       w.b - v.b AS change_pp
FROM won w
LEFT JOIN LATERAL (SELECT max(f.survey_year) AS prev_year FROM f
                   WHERE f.series = w.series AND f.survey_year < w.survey_year) p ON true
LEFT JOIN won v ON v.series = w.series AND v.survey_year = p.prev_year AND v.indicator_code = w.indicator_code
