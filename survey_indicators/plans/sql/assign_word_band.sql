-- Layout column of every distinct word by its left edge.
SELECT DISTINCT doc_id, page_number, word_seq,
       CASE WHEN x0 < 480 THEN 1 WHEN x0 < 960 THEN 2 ELSE 3 END AS band
FROM report_words
