-- The registry after the latest update of each source: known sources change only notes and
-- load time; new sources get ids after the largest one, in code order.
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_code
                                                       ORDER BY submitted_at DESC) AS rn
                          FROM source_updates) WHERE rn = 1),
     new AS (SELECT u.*, row_number() OVER (ORDER BY u.source_code) AS k FROM u
             WHERE u.source_code NOT IN (SELECT source_code FROM source_registry))
SELECT r.id, r.source_code, r.source_name, r.edition, r.survey_year, r.n_talent,
       r.n_employers, r.n_markets, r.publication_url,
       CASE WHEN u.source_code IS NULL THEN r.notes ELSE u.notes END AS notes,
       CASE WHEN u.source_code IS NULL THEN r.loaded_at
            ELSE TIMESTAMPTZ '2027-01-01 00:00:00+00' END AS loaded_at
FROM source_registry r LEFT JOIN u ON u.source_code = r.source_code
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM source_registry) + k, source_code, source_name, edition,
       survey_year, n_talent, n_employers, n_markets, publication_url, notes,
       TIMESTAMPTZ '2027-01-01 00:00:00+00'
FROM new
