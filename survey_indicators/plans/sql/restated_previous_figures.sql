-- Quoted figures of the previous edition against what earlier editions published.
WITH f AS (SELECT regexp_extract(source_code, '^(.*)_([0-9]{4})$', 1) AS series,
                  regexp_extract(source_code, '^(.*)_([0-9]{4})$', 2)::INTEGER AS survey_year, indicator_code, landed_at,
                  CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END AS v,
                  CASE WHEN isnan(year_prev_pct) THEN NULL ELSE year_prev_pct END AS q
           FROM global_facts WHERE regexp_matches(source_code, '_[0-9]{4}$')),
     c AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY series, survey_year, indicator_code
               ORDER BY landed_at DESC, v DESC NULLS LAST, q DESC NULLS LAST) = 1)
SELECT c.series, c.survey_year, c.indicator_code, c.q AS stated_prev_pct, p.prev_year, b.v AS published_pct,
       c.q - b.v AS difference_pp, m.matched_year
FROM c
LEFT JOIN LATERAL (SELECT max(f.survey_year) AS prev_year FROM f
                   WHERE f.series = c.series AND f.survey_year < c.survey_year) p ON true
LEFT JOIN c b ON b.series = c.series AND b.survey_year = p.prev_year AND b.indicator_code = c.indicator_code
LEFT JOIN LATERAL (SELECT max(e.survey_year) AS matched_year FROM c e
                   WHERE e.series = c.series AND e.indicator_code = c.indicator_code
                     AND e.survey_year < c.survey_year AND e.v = c.q) m ON true
WHERE c.q IS NOT NULL
