-- Per member, one row per distinct matched (code, level1, level2, desc).
SELECT eg_nid, person_id, icd_code AS trigger_code, "desc" AS level_1_desc, level2 AS level_2_desc
FROM (
    SELECT DISTINCT d.eg_nid, d.person_id, d.icd_code, t.level1, t.level2, t."desc"
    FROM latest_period_diagnoses d
    JOIN code_prefix_match m USING (icd_code)
    JOIN trigger_lookup_described t ON t.codes = m.trigger_code
)
