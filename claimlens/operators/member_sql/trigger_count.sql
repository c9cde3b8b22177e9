-- Per member with a match, distinct trigger descriptions (a NULL description counts once).
SELECT d.eg_nid, d.person_id,
       CAST(count(DISTINCT t."desc") + max(CASE WHEN t."desc" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS trigger_count
FROM latest_period_diagnoses d
JOIN code_prefix_match m USING (icd_code)
JOIN trigger_lookup_described t ON t.codes = m.trigger_code
GROUP BY ALL
