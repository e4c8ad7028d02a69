-- Each market's indicator value against the previous edition of the same report series.
WITH v AS (SELECT regexp_extract(source_code, '^(.*)_([0-9]{4})$', 1) AS series,
                  CAST(regexp_extract(source_code, '^(.*)_([0-9]{4})$', 2) AS INTEGER) AS survey_year,
                  country_code, indicator_code,
                  avg(CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END) AS value_pct
           FROM market_facts
           WHERE regexp_matches(source_code, '^(.*)_([0-9]{4})$')
           GROUP BY ALL),
     e AS (SELECT DISTINCT series, survey_year FROM v),
     p AS (SELECT series, survey_year,
                  lag(survey_year) OVER (PARTITION BY series ORDER BY survey_year) AS prev_year
           FROM (SELECT DISTINCT regexp_extract(source_code, '^(.*)_([0-9]{4})$', 1) AS series,
                        CAST(regexp_extract(source_code, '^(.*)_([0-9]{4})$', 2) AS INTEGER) AS survey_year
                 FROM market_facts WHERE regexp_matches(source_code, '^(.*)_([0-9]{4})$')))
SELECT v.series, v.survey_year, v.country_code, v.indicator_code, v.value_pct,
       p.prev_year, w.value_pct AS prev_value_pct, v.value_pct - w.value_pct AS change_pp
FROM v JOIN p USING (series, survey_year)
LEFT JOIN v w ON w.series = v.series AND w.survey_year = p.prev_year
             AND w.country_code = v.country_code AND w.indicator_code = v.indicator_code
WHERE v.value_pct IS NOT NULL
