-- Extracted values on which a rule's own patterns, each tried alone, give different numbers.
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
             FROM raw),
     pages AS (SELECT p.*, coalesce(t.page_text, '') AS page_text, coalesce(t.b1, '') AS b1,
                      coalesce(t.b2, '') AS b2, coalesce(t.b3, '') AS b3
               FROM page_map p LEFT JOIN txt t USING (doc_id, page_number)),
     pats AS (SELECT code, band, unnest(patterns) AS p, generate_subscripts(patterns, 1) AS pi
              FROM indicator_rules),
     tries AS (SELECT g.doc_id, g.page_number, r.code, r.pi,
                      regexp_extract(CASE r.band WHEN 1 THEN g.b1 WHEN 2 THEN g.b2 WHEN 3 THEN g.b3
                                     ELSE g.page_text END, '(?i)' || r.p, 1) AS first_try,
                      regexp_extract(g.page_text, '(?i)' || r.p, 1) AS page_try
               FROM pages g CROSS JOIN pats r),
     own AS (SELECT doc_id, page_number, code, pi, first_try <> '' AS in_band,
                    coalesce(nullif(first_try, ''), nullif(page_try, '')) AS found
             FROM tries)
SELECT doc_id, page_number, code AS indicator_code,
       TRY_CAST(first(found ORDER BY in_band DESC, pi) AS DOUBLE) AS value_pct,
       list_sort(list_distinct(list(TRY_CAST(found AS DOUBLE)))) AS found_pcts
FROM own WHERE found IS NOT NULL GROUP BY doc_id, page_number, code
HAVING count(DISTINCT TRY_CAST(found AS DOUBLE)) > 1
