-- One row per landed candidate with its latest record, and counts of the latest records that name it.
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
     named AS (SELECT r.*, p.fetched_at, CASE WHEN json_type(json_extract(rec, '$."id"')) IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$."id"')::VARCHAR::BIGINT END AS id,
                      CASE WHEN json_type(json_extract(rec, '$."candidateId"')) IN ('BIGINT', 'UBIGINT') THEN json_extract(rec, '$."candidateId"')::VARCHAR::BIGINT END AS candidate
               FROM records r JOIN pages p USING (collection, page)),
     latest AS (SELECT * FROM named WHERE id IS NULL
                UNION ALL
                SELECT * FROM named WHERE id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY collection, id ORDER BY fetched_at DESC, page DESC, item_index DESC) = 1),
     others AS (SELECT candidate, count(*) FILTER (WHERE collection = 'pipeline') AS n_pipeline,
                       list_sort(list(DISTINCT json_extract_string(rec, '$."stage"'))
                           FILTER (WHERE collection = 'pipeline' AND json_type(json_extract(rec, '$."stage"')) = 'VARCHAR')) AS stages,
                       count(*) FILTER (WHERE collection = 'placements') AS n_placements,
                       count(*) FILTER (WHERE collection = 'candidate-notes') AS n_notes
                FROM latest WHERE candidate IS NOT NULL AND collection <> 'candidates' GROUP BY candidate)
SELECT c.id AS candidate_id, CASE WHEN json_type(json_extract(rec, '$."status"')) <> 'NULL' THEN json_extract_string(rec, '$."status"') END AS status,
       CASE WHEN json_type(json_extract(rec, '$."source"')) <> 'NULL' THEN json_extract_string(rec, '$."source"') END AS source,
       coalesce(o.n_pipeline, 0) AS n_pipeline, coalesce(o.stages, []) AS stages,
       coalesce(o.n_placements, 0) AS n_placements, coalesce(o.n_notes, 0) AS n_notes
FROM latest c LEFT JOIN others o ON o.candidate = c.id
WHERE c.collection = 'candidates' AND c.id IS NOT NULL
