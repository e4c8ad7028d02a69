-- Record fields whose non-null JSON type varies within a collection.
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
     records AS (SELECT p.collection, p.page, i.idx AS item_index,
                        json_extract(p.body, CASE WHEN l.records_path = '$' THEN '$[' ELSE l.records_path || '[' END
                                             || i.idx || ']') AS rec
                 FROM pages p JOIN located l USING (collection, page)
                 CROSS JOIN LATERAL (SELECT unnest(range(p.n_records::BIGINT)) AS idx) i),
     fields AS (SELECT r.collection, r.page, r.item_index, k.key AS field,
                       CASE json_type(json_extract(r.rec, '$."' || k.key || '"')) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'null' END AS json_type
                FROM records r
                CROSS JOIN LATERAL (SELECT unnest(json_keys(r.rec)) AS key) k
                WHERE json_type(r.rec) = 'OBJECT')
SELECT collection, field, list_sort(list_distinct(list(json_type))) AS types,
       count(*)::BIGINT AS n_records
FROM fields WHERE json_type <> 'null'
GROUP BY collection, field HAVING count(DISTINCT json_type) >= 2
