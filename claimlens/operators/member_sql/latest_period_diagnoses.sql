-- Distinct diagnosis codes per member over latest-period medical lines.
SELECT DISTINCT l.eg_nid, l.person_id, c.icd_code
FROM latest_lines l
JOIN (
    SELECT claim_line_id, unnest([condition_1_source_value, condition_2_source_value,
                                  condition_3_source_value, condition_4_source_value]) AS icd_code
    FROM medical_diagnosis
) c USING (claim_line_id)
WHERE c.icd_code IS NOT NULL
