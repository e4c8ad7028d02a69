-- Whether the notes of each report-wide figure quote it and the figure before it.
WITH f AS (SELECT source_code, indicator_code,
                  CASE WHEN isnan(value_pct) THEN NULL ELSE value_pct END AS value_pct,
                  CASE WHEN isnan(year_prev_pct) THEN NULL ELSE year_prev_pct END AS year_prev_pct,
                  coalesce(notes, '') AS notes
           FROM global_facts),
     q AS (SELECT *, regexp_extract_all(notes, '[0-9]+(?:\.[0-9]+)?(?:%|pp| percentage points)?') AS found,
                  regexp_extract(notes, '^p\.([0-9]+(?:/[0-9]+)*)', 1) AS cited FROM f),
     n AS (SELECT *, list_transform(list_filter(found, lambda x: suffix(x, '%')), lambda x: CAST(rtrim(x, '%') AS DOUBLE)) AS pct,
                  list_transform(list_filter(found, lambda x: contains(x, 'p')), lambda x: CAST(regexp_extract(x, '^[0-9.]+') AS DOUBLE)) AS pp
           FROM q)
SELECT source_code, indicator_code, value_pct, year_prev_pct,
       CASE WHEN cited = '' THEN CAST([] AS INTEGER[]) ELSE CAST(string_split(cited, '/') AS INTEGER[]) END AS pages,
       CASE WHEN value_pct IS NOT NULL THEN list_contains(pct, value_pct) END AS value_quoted,
       CASE WHEN year_prev_pct IS NOT NULL THEN list_contains(pct, year_prev_pct)
            OR coalesce(list_contains(pp, round(abs(value_pct - year_prev_pct), 2)), false) END AS prev_quoted
FROM n
