-- Every distinct word's text normalised as report text is before matching.
SELECT DISTINCT doc_id, page_number, word_seq,
       trim(regexp_replace(regexp_replace(translate(text, '‘’–—', '''''--'), '(?i)pay/[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+benefits', 'pay/benefits', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')) AS text
FROM report_words
