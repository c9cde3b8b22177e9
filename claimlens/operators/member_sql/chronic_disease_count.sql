-- Distinct chronic diseases per latest-period member, and the prevalence tier.
WITH members AS (SELECT DISTINCT eg_nid, person_id FROM latest_lines),
counts AS (
    SELECT d.eg_nid, d.person_id, count(DISTINCT k.disease) AS n
    FROM latest_period_diagnoses d JOIN chronic_dictionary_long k ON k.code = d.icd_code
    GROUP BY ALL
)
SELECT m.eg_nid, m.person_id, CAST(coalesce(c.n, 0) AS BIGINT) AS disease_count,
       CASE WHEN coalesce(c.n, 0) >= 6 THEN 'Tier 1' WHEN coalesce(c.n, 0) >= 4 THEN 'Tier 2'
            WHEN coalesce(c.n, 0) >= 2 THEN 'Tier 3' WHEN coalesce(c.n, 0) >= 1 THEN 'Tier 4' ELSE 'Tier 5' END
           AS prevalence_tier
FROM members m LEFT JOIN counts c USING (eg_nid, person_id)
