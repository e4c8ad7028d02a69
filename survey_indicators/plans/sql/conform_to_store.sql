-- Landed facts in the stored column set, with percentages as decimal(5,2) rounded half-up.
SELECT source_code, country_name, country_code, indicator_code, indicator_label,
       respondent_type,
       CAST(round(CAST(CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END
                       AS DECIMAL(32,15)), 2) AS DECIMAL(5,2)) AS value_pct,
       CAST(round(CAST(CASE WHEN isnan(global_avg_pct) THEN NULL ELSE global_avg_pct END
                       AS DECIMAL(32,15)), 2) AS DECIMAL(5,2)) AS global_avg_pct,
       page_number, extraction_note
FROM market_facts
