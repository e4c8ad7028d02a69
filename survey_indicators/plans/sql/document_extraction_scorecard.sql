-- Per report document: pages, wordless pages, fact rows, filled, explained, outliers.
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
     hits AS (SELECT doc_id, page_number, code,
                     arg_min(first_try, pi) FILTER (WHERE first_try <> '') AS band_hit,
                     arg_min(page_try, pi) FILTER (WHERE page_try <> '') AS page_hit
              FROM tries GROUP BY doc_id, page_number, code),
     facts AS (SELECT g.doc_id, g.page_number, g.country_name, g.country_code,
                      r.code AS indicator_code, r.label AS indicator_label, r.respondent_type,
                      TRY_CAST(coalesce(h.band_hit, h.page_hit) AS DOUBLE) AS found,
                      r.global_avg AS global_avg_pct,
                      (SELECT min(o.note) FROM rule_overrides o
                       WHERE o.indicator_code = r.code
                         AND list_contains(o.entities, g.country_code) = o.inside) AS override_note
               FROM pages g CROSS JOIN indicator_rules r
               LEFT JOIN hits h ON h.doc_id = g.doc_id AND h.page_number = g.page_number
                               AND h.code = r.code),
     out AS (SELECT doc_id, page_number, country_name, country_code, indicator_code, indicator_label,
       respondent_type, CASE WHEN override_note IS NULL THEN found END AS value_pct,
       global_avg_pct,
       coalesce(override_note, CASE WHEN found IS NULL THEN 'not in report' ELSE '' END)
         AS extraction_note
FROM facts),
     docs AS (SELECT p.doc_id, count(*) AS n_pages,
                     count(*) FILTER (WHERE t.doc_id IS NULL) AS n_wordless_pages
              FROM page_map p LEFT JOIN txt t USING (doc_id, page_number)
              GROUP BY p.doc_id),
     rows AS (SELECT doc_id, count(*) AS n_rows, count(value_pct) AS filled,
                     count(*) FILTER (WHERE value_pct IS NULL
                                        AND starts_with(extraction_note, 'not in report'))
                       AS explained,
                     count(*) FILTER (WHERE abs(value_pct - global_avg_pct) > 25) AS outliers
              FROM out GROUP BY doc_id)
SELECT d.doc_id, d.n_pages::BIGINT AS n_pages, d.n_wordless_pages::BIGINT AS n_wordless_pages,
       coalesce(r.n_rows, 0)::BIGINT AS n_rows, coalesce(r.filled, 0)::BIGINT AS filled,
       coalesce(r.explained, 0)::BIGINT AS explained, coalesce(r.outliers, 0)::BIGINT AS outliers,
       CASE WHEN r.n_rows > 0 THEN 100.0 * r.filled / r.n_rows END AS coverage_pct
FROM docs d LEFT JOIN rows r USING (doc_id)
