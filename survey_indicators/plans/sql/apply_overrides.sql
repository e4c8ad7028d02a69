-- Landed facts with overridden values blanked and the smallest applying note recorded.
WITH f AS (SELECT m.*,
                  (SELECT min(o.note) FROM rule_overrides o
                   WHERE o.indicator_code = m.indicator_code
                     AND list_contains(o.entities, m.country_code) = o.inside) AS override_note
           FROM market_facts m)
SELECT source_code, country_code, indicator_code, landed_at,
       CASE WHEN override_note IS NOT NULL OR isnan(value_pct) THEN NULL ELSE value_pct END
         AS value_pct,
       coalesce(override_note, extraction_note) AS extraction_note
FROM f
