-- Distinct words of mapped pages, tagged with their market.
SELECT DISTINCT w.doc_id, w.page_number, w.word_seq, w.text, w.x0, w.top, p.country_code
FROM report_words w JOIN (SELECT DISTINCT doc_id, page_number, country_code FROM page_map) p
  ON p.doc_id = w.doc_id AND p.page_number = w.page_number
