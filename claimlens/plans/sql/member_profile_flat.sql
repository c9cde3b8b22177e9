-- The left-joined member profile flattened to scalar columns: one row per spine row.
SELECT s.eg_nid AS group_number, s.plan_year, s.member_unique_id,
       coalesce(a.max_claim_date, '') AS adherence_max_claim_date,
       CAST(coalesce(a.records, 0) AS BIGINT) AS adherence_records,
       coalesce(c.max_claim_date, '') AS caregap_max_claim_date,
       array_to_string(coalesce(c.rule_ids, []::VARCHAR[]), ',') AS caregap_rule_ids,
       coalesce(t.cost_id, '') AS cost_id,
       coalesce(p.prevalence_tier, '') AS prevalence_tier,
       CAST(coalesce(g.trigger_count, 0) AS BIGINT) AS trigger_count,
       u.outpatient_utilization, u.inpatient_utilization, u.ambulatory_surgical_utilization,
       u.emergency_utilization, u.urgent_care_utilization
FROM member_spine s
LEFT JOIN adherence_by_plan_year a
  ON a.eg_nid = s.eg_nid AND a.plan_year = s.plan_year AND a.member_unique_id = s.member_unique_id
LEFT JOIN caregaps_by_plan_year c
  ON c.eg_nid = s.eg_nid AND c.plan_year = s.plan_year AND c.member_unique_id = s.member_unique_id
LEFT JOIN cost_tier t ON t.eg_nid = s.eg_nid AND t.person_id = s.member_unique_id
LEFT JOIN chronic_disease_count p ON p.eg_nid = s.eg_nid AND p.person_id = s.member_unique_id
LEFT JOIN trigger_count g ON g.eg_nid = s.eg_nid AND g.person_id = s.member_unique_id
LEFT JOIN utilization_counts u ON u.eg_nid = s.eg_nid AND u.person_id = s.member_unique_id
