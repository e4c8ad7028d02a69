-- Every mapped page with every indicator rule.
SELECT p.doc_id, p.page_number, p.country_code, r.code AS indicator_code, r.band
FROM page_map p CROSS JOIN indicator_rules r
