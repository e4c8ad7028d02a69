-- Positions from 0 to each collection's end that no current page covers, one by one, then joined to runs.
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
     covered AS (SELECT DISTINCT p.collection, unnest(range(r.page_offset, r.page_offset + p.n_records::BIGINT)) AS position
                 FROM pages p JOIN api_requests r
                   ON r.collection = p.collection AND r.page = p.page AND r.answered_at = p.fetched_at),
     ends AS (SELECT c.collection, coalesce(any_value(t.declared_total), max(v.position) + 1, 0) AS n
              FROM (SELECT DISTINCT collection FROM api_responses) c
              LEFT JOIN totals t USING (collection) LEFT JOIN covered v USING (collection) GROUP BY c.collection),
     missing AS (SELECT e.collection, e.position
                 FROM (SELECT collection, unnest(range(n::BIGINT)) AS position FROM ends) e
                 ANTI JOIN covered v USING (collection, position)),
     runs AS (SELECT *, position - row_number() OVER (PARTITION BY collection ORDER BY position) AS run FROM missing)
SELECT collection, min(position) AS first_position, max(position) AS last_position, count(*) AS n_missing
FROM runs GROUP BY collection, run
