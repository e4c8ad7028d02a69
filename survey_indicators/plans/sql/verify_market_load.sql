-- Per source: rows, markets, indicators, filled, explained and unexplained values.
SELECT source_code, count(*)::BIGINT AS n_rows,
       count(DISTINCT country_code)::BIGINT AS n_markets,
       count(DISTINCT indicator_code)::BIGINT AS n_indicators,
       count(*) FILTER (WHERE value_pct IS NOT NULL AND NOT isnan(value_pct))::BIGINT AS n_values,
       count(*) FILTER (WHERE (value_pct IS NULL OR isnan(value_pct))
                          AND coalesce(starts_with(extraction_note, 'not in report'), false))::BIGINT
         AS n_explained,
       count(*) FILTER (WHERE (value_pct IS NULL OR isnan(value_pct))
                          AND NOT coalesce(starts_with(extraction_note, 'not in report'), false))::BIGINT
         AS n_unexplained,
       count(*) FILTER (WHERE (value_pct IS NULL OR isnan(value_pct))
                          AND NOT coalesce(starts_with(extraction_note, 'not in report'), false)) > 0
         AS flagged
FROM market_facts GROUP BY source_code
