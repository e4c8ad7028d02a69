-- Rule attributes of each landed fact, and whether a rule defines its indicator.
SELECT f.source_code, f.country_code, f.indicator_code, f.landed_at,
       r.label AS rule_label, r.respondent_type AS rule_respondent_type,
       r.global_avg AS rule_global_avg, r.code IS NOT NULL AS known
FROM market_facts f LEFT JOIN indicator_rules r ON r.code = f.indicator_code
