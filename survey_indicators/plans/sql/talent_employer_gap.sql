-- Talent and employer values of the same question per source and market, and their gap.
WITH v AS (SELECT source_code, country_code, indicator_code,
                  avg(CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END) AS v
           FROM market_facts GROUP BY ALL HAVING v IS NOT NULL),
     t AS (SELECT source_code, country_code, substr(indicator_code, 8) AS topic, v
           FROM v WHERE indicator_code IN (SELECT code FROM indicator_rules)
             AND starts_with(indicator_code, 'talent_')),
     e AS (SELECT source_code, country_code, substr(indicator_code, 10) AS topic, v
           FROM v WHERE indicator_code IN (SELECT code FROM indicator_rules)
             AND starts_with(indicator_code, 'employer_'))
SELECT t.source_code, t.country_code, t.topic, t.v AS talent_pct, e.v AS employer_pct,
       t.v - e.v AS gap_pp
FROM t JOIN e USING (source_code, country_code, topic)
