-- Per collection: fetches, refetched pages, failures, current pages, records, total.
WITH ok AS (SELECT *, row_number() OVER (PARTITION BY collection, page
                                            ORDER BY fetched_at DESC, body DESC) AS rn
            FROM api_responses WHERE status = 200 AND json_valid(body)),
     cur AS (SELECT collection, page, fetched_at, body FROM ok WHERE rn = 1),
     located AS (SELECT *,
                        CASE WHEN json_type(body) = 'OBJECT'
                                  AND json_type(body, '$.items') = 'ARRAY' THEN '$.items'
                             WHEN json_type(body) = 'ARRAY' THEN '$'
                             WHEN json_type(body) = 'OBJECT' THEN
                               '$."' || list_filter(json_keys(body), lambda k:
                                   json_type(body, '$."' || k || '"') = 'ARRAY'
                                   AND json_array_length(body, '$."' || k || '"') > 0)[1] || '"'
                        END AS records_path
                 FROM cur),
     pages AS (SELECT collection, page, fetched_at, body,
                      coalesce(json_array_length(body, records_path), 0) AS n_records,
                      CASE WHEN json_type(body) = 'OBJECT'
                                AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
                           THEN json_extract(body, '$.total')::BIGINT END AS total
               FROM located),
     totals AS (SELECT collection, arg_min(total, page) AS declared_total
                FROM pages WHERE total IS NOT NULL GROUP BY collection),
     per_page AS (SELECT collection, page, count(*) AS n,
                         count(*) FILTER (WHERE status <> 200) AS n_err,
                         count(*) FILTER (WHERE status = 200 AND NOT json_valid(body)) AS n_bad
                  FROM api_responses GROUP BY collection, page),
     per_coll AS (SELECT collection, sum(n) AS n_fetches, count(*) AS n_pages,
                         count(*) FILTER (WHERE n > 1) AS n_refetched_pages,
                         sum(n_err) AS n_error_fetches, sum(n_bad) AS n_unparsable
                  FROM per_page GROUP BY collection),
     cur_coll AS (SELECT collection, count(*) AS n_current_pages, sum(n_records) AS n_records
                  FROM pages GROUP BY collection)
SELECT c.collection, c.n_fetches::BIGINT AS n_fetches, c.n_pages::BIGINT AS n_pages,
       c.n_refetched_pages::BIGINT AS n_refetched_pages,
       c.n_error_fetches::BIGINT AS n_error_fetches, c.n_unparsable::BIGINT AS n_unparsable,
       coalesce(k.n_current_pages, 0)::BIGINT AS n_current_pages,
       coalesce(k.n_records, 0)::BIGINT AS n_records, t.declared_total::BIGINT AS declared_total
FROM per_coll c LEFT JOIN cur_coll k USING (collection) LEFT JOIN totals t USING (collection)
