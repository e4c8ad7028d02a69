-- Per source: coverage of the declared market by rule indicator grid, and gap counts.
WITH km AS (SELECT DISTINCT unnest(allowed_values) AS cc FROM column_dictionary
            WHERE table_name = 'market_facts' AND column_name = 'country_code'),
     rc AS (SELECT DISTINCT code FROM indicator_rules),
     f AS (SELECT *, CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END AS v,
                  coalesce(starts_with(extraction_note, 'not in report'), false) AS why
           FROM market_facts),
     s AS (
  SELECT source_code,
         count(DISTINCT CASE WHEN country_code IN (SELECT cc FROM km) THEN country_code END)
           * (SELECT count(*) FROM rc) AS expected_cells,
         count(DISTINCT CASE WHEN country_code IN (SELECT cc FROM km)
                              AND indicator_code IN (SELECT code FROM rc) AND v IS NOT NULL
                             THEN country_code || '|' || indicator_code END) AS filled_cells,
         count(*) AS n_rows,
         count(*) FILTER (WHERE v IS NULL AND why) AS explained,
         count(*) FILTER (WHERE v IS NULL AND NOT why) AS unexplained
  FROM f GROUP BY source_code)
SELECT source_code, expected_cells::BIGINT AS expected_cells, filled_cells::BIGINT AS filled_cells,
       CASE WHEN expected_cells > 0 THEN 100.0 * filled_cells / expected_cells END AS coverage_pct,
       n_rows::BIGINT AS n_rows, explained::BIGINT AS explained, unexplained::BIGINT AS unexplained
FROM s
