-- Count and share of each candidate status, candidate source and pipeline stage.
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
     wanted(collection, field) AS (VALUES ('candidates', 'status'), ('candidates', 'source'),
                                          ('pipeline', 'stage')),
     vals AS (SELECT r.collection, w.field,
                     CASE WHEN json_type(json_extract(r.rec, '$."' || w.field || '"')) = 'VARCHAR'
                          THEN json_extract_string(r.rec, '$."' || w.field || '"')
                          WHEN json_type(json_extract(r.rec, '$."' || w.field || '"')) IN ('NULL')
                            OR json_extract(r.rec, '$."' || w.field || '"') IS NULL THEN NULL
                          ELSE json_extract(r.rec, '$."' || w.field || '"')::VARCHAR END AS value
              FROM records r JOIN wanted w ON w.collection = r.collection),
     n_recs AS (SELECT collection, count(*) AS records FROM records GROUP BY collection)
SELECT v.collection, v.field, v.value, count(*)::BIGINT AS n,
       100.0 * count(*) / any_value(n.records) AS pct
FROM vals v JOIN n_recs n USING (collection)
GROUP BY v.collection, v.field, v.value
