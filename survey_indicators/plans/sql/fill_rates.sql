-- Share of records passing each profiled field's fill test.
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
     rates AS (
SELECT 'candidates' AS collection, 'openToWork' AS field, 'strict_true' AS test,
       (SELECT count(*) FROM records WHERE collection = 'candidates' AND coalesce(json_type(json_extract(rec, '$."openToWork"')) = 'BOOLEAN' AND json_extract(rec, '$."openToWork"')::VARCHAR = 'true', false))::BIGINT AS filled,
       (SELECT count(*) FROM records WHERE collection = 'candidates')::BIGINT AS records
UNION ALL
SELECT 'candidates' AS collection, 'location' AS field, 'not_null' AS test,
       (SELECT count(*) FROM records WHERE collection = 'candidates' AND coalesce(json_type(json_extract(rec, '$."location"')) <> 'NULL', false))::BIGINT AS filled,
       (SELECT count(*) FROM records WHERE collection = 'candidates')::BIGINT AS records
UNION ALL
SELECT 'candidates' AS collection, 'company' AS field, 'not_null' AS test,
       (SELECT count(*) FROM records WHERE collection = 'candidates' AND coalesce(json_type(json_extract(rec, '$."company"')) <> 'NULL', false))::BIGINT AS filled,
       (SELECT count(*) FROM records WHERE collection = 'candidates')::BIGINT AS records
UNION ALL
SELECT 'candidates' AS collection, 'skills' AS field, 'non_empty_list' AS test,
       (SELECT count(*) FROM records WHERE collection = 'candidates' AND coalesce(json_type(json_extract(rec, '$."skills"')) = 'ARRAY' AND json_array_length(json_extract(rec, '$."skills"')) > 0, false))::BIGINT AS filled,
       (SELECT count(*) FROM records WHERE collection = 'candidates')::BIGINT AS records
UNION ALL
SELECT 'candidates' AS collection, 'scrapedOn' AS field, 'not_null' AS test,
       (SELECT count(*) FROM records WHERE collection = 'candidates' AND coalesce(json_type(json_extract(rec, '$."scrapedOn"')) <> 'NULL', false))::BIGINT AS filled,
       (SELECT count(*) FROM records WHERE collection = 'candidates')::BIGINT AS records
UNION ALL
SELECT 'candidates' AS collection, 'branche' AS field, 'not_null' AS test,
       (SELECT count(*) FROM records WHERE collection = 'candidates' AND coalesce(json_type(json_extract(rec, '$."branche"')) <> 'NULL', false))::BIGINT AS filled,
       (SELECT count(*) FROM records WHERE collection = 'candidates')::BIGINT AS records
UNION ALL
SELECT 'candidates' AS collection, 'industry' AS field, 'not_null' AS test,
       (SELECT count(*) FROM records WHERE collection = 'candidates' AND coalesce(json_type(json_extract(rec, '$."industry"')) <> 'NULL', false))::BIGINT AS filled,
       (SELECT count(*) FROM records WHERE collection = 'candidates')::BIGINT AS records
UNION ALL
SELECT 'pipeline' AS collection, 'rejection_reason' AS field, 'any_truthy' AS test,
       (SELECT count(*) FROM records WHERE collection = 'pipeline' AND (coalesce(CASE WHEN json_type(json_extract(rec, '$."rejectionReason"')) = 'BOOLEAN' THEN json_extract(rec, '$."rejectionReason"')::VARCHAR = 'true' WHEN json_type(json_extract(rec, '$."rejectionReason"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(rec, '$."rejectionReason"')::VARCHAR::DOUBLE <> 0 WHEN json_type(json_extract(rec, '$."rejectionReason"')) = 'VARCHAR' THEN length(json_extract_string(json_extract(rec, '$."rejectionReason"'), '$')) > 0 WHEN json_type(json_extract(rec, '$."rejectionReason"')) = 'ARRAY' THEN json_array_length(json_extract(rec, '$."rejectionReason"')) > 0 WHEN json_type(json_extract(rec, '$."rejectionReason"')) = 'OBJECT' THEN len(json_keys(json_extract(rec, '$."rejectionReason"'))) > 0 END, false) OR coalesce(CASE WHEN json_type(json_extract(rec, '$."rejection_reason"')) = 'BOOLEAN' THEN json_extract(rec, '$."rejection_reason"')::VARCHAR = 'true' WHEN json_type(json_extract(rec, '$."rejection_reason"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(rec, '$."rejection_reason"')::VARCHAR::DOUBLE <> 0 WHEN json_type(json_extract(rec, '$."rejection_reason"')) = 'VARCHAR' THEN length(json_extract_string(json_extract(rec, '$."rejection_reason"'), '$')) > 0 WHEN json_type(json_extract(rec, '$."rejection_reason"')) = 'ARRAY' THEN json_array_length(json_extract(rec, '$."rejection_reason"')) > 0 WHEN json_type(json_extract(rec, '$."rejection_reason"')) = 'OBJECT' THEN len(json_keys(json_extract(rec, '$."rejection_reason"'))) > 0 END, false)))::BIGINT AS filled,
       (SELECT count(*) FROM records WHERE collection = 'pipeline')::BIGINT AS records)
SELECT collection, field, test, filled, records,
       CASE WHEN records > 0 THEN 100.0 * filled / records END AS pct
FROM rates
