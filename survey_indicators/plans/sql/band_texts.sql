-- The reading-order, normalised text of each layout column of each page with words.
WITH w AS (SELECT DISTINCT doc_id, page_number, word_seq, text, x0, top FROM report_words),
     wl AS (SELECT *, round_even(top / 5, 0) * 5 AS line,
                   CASE WHEN x0 < 480 THEN 1 WHEN x0 < 960 THEN 2 ELSE 3 END AS band
            FROM w),
     raw AS (SELECT doc_id, page_number,
                    string_agg(text, ' ' ORDER BY line, x0, word_seq) AS t0,
                    string_agg(text, ' ' ORDER BY line, x0, word_seq) FILTER (WHERE band = 1) AS t1,
                    string_agg(text, ' ' ORDER BY line, x0, word_seq) FILTER (WHERE band = 2) AS t2,
                    string_agg(text, ' ' ORDER BY line, x0, word_seq) FILTER (WHERE band = 3) AS t3
             FROM wl GROUP BY doc_id, page_number),
     txt AS (SELECT doc_id, page_number, trim(regexp_replace(regexp_replace(translate(t0, '‘’–—', '''''--'), '(?i)pay/[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+benefits', 'pay/benefits', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')) AS page_text,
                    trim(regexp_replace(regexp_replace(translate(coalesce(t1, ''), '‘’–—', '''''--'), '(?i)pay/[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+benefits', 'pay/benefits', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')) AS b1, trim(regexp_replace(regexp_replace(translate(coalesce(t2, ''), '‘’–—', '''''--'), '(?i)pay/[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+benefits', 'pay/benefits', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')) AS b2,
                    trim(regexp_replace(regexp_replace(translate(coalesce(t3, ''), '‘’–—', '''''--'), '(?i)pay/[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+benefits', 'pay/benefits', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')) AS b3
             FROM raw)
SELECT doc_id, page_number, 1 AS band, b1 AS text FROM txt
UNION ALL SELECT doc_id, page_number, 2, b2 FROM txt
UNION ALL SELECT doc_id, page_number, 3, b3 FROM txt
