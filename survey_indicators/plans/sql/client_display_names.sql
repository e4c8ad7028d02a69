-- A display name for each client record: first non-empty name field, else its id.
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
                 CROSS JOIN LATERAL (SELECT unnest(range(p.n_records::BIGINT)) AS idx) i)
SELECT page, item_index::INTEGER AS item_index, CASE WHEN json_type(json_extract(rec, '$."id"')) IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$."id"')::VARCHAR::BIGINT END AS id,
       coalesce(CASE WHEN json_type(json_extract(rec, '$."name"')) = 'VARCHAR' AND length(json_extract_string(rec, '$."name"')) > 0 THEN json_extract_string(rec, '$."name"') END, CASE WHEN json_type(json_extract(rec, '$."companyName"')) = 'VARCHAR' AND length(json_extract_string(rec, '$."companyName"')) > 0 THEN json_extract_string(rec, '$."companyName"') END, CASE WHEN json_type(json_extract(rec, '$."clientName"')) = 'VARCHAR' AND length(json_extract_string(rec, '$."clientName"')) > 0 THEN json_extract_string(rec, '$."clientName"') END,
                (CASE WHEN json_type(json_extract(rec, '$."id"')) IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$."id"')::VARCHAR::BIGINT END)::VARCHAR) AS display_name
FROM records WHERE collection = 'clients'
