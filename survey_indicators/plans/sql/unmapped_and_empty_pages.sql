-- Pages with words but no mapping, and mapped pages without words.
WITH w AS (SELECT doc_id, page_number, count(DISTINCT word_seq) AS n
           FROM report_words GROUP BY doc_id, page_number),
     m AS (SELECT DISTINCT doc_id, page_number FROM page_map)
SELECT doc_id, page_number, 'unmapped' AS issue, n::BIGINT AS n_words
FROM w ANTI JOIN m USING (doc_id, page_number)
UNION ALL
SELECT doc_id, page_number, 'no_words', 0::BIGINT
FROM m ANTI JOIN w USING (doc_id, page_number)
