-- The latest landed row per (source, market, indicator), NaN as NULL.
WITH f AS (SELECT source_code, country_name, country_code, indicator_code, indicator_label,
                  respondent_type,
                  CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END AS value_pct,
                  CASE WHEN isnan(global_avg_pct) THEN NULL ELSE global_avg_pct END AS global_avg_pct,
                  page_number, extraction_note, landed_at
           FROM market_facts),
     r AS (SELECT *, row_number() OVER (
             PARTITION BY source_code, country_code, indicator_code
             ORDER BY landed_at DESC, value_pct DESC NULLS LAST, extraction_note DESC NULLS LAST,
                      country_name DESC, indicator_label DESC, respondent_type DESC,
                      global_avg_pct DESC NULLS LAST, page_number DESC NULLS LAST) AS rn
           FROM f)
SELECT source_code, country_name, country_code, indicator_code, indicator_label, respondent_type,
       value_pct, global_avg_pct, page_number, extraction_note, landed_at
FROM r WHERE rn = 1
