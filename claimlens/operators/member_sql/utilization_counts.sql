-- Per latest-period member, distinct claims per care setting.
SELECT eg_nid, person_id,
       count(DISTINCT claim_id) FILTER (WHERE upper(admission_flag) LIKE '%OUT PATIENT%') AS outpatient_utilization,
       count(DISTINCT claim_id) FILTER (WHERE upper(admission_flag) LIKE '%IN PATIENT%') AS inpatient_utilization,
       count(DISTINCT claim_id) FILTER (WHERE upper(admission_flag) LIKE '%AMBULATORY%') AS ambulatory_surgical_utilization,
       count(DISTINCT claim_id) FILTER (WHERE upper(admission_flag) LIKE '%EMERGENCY%') AS emergency_utilization,
       count(DISTINCT claim_id) FILTER (WHERE upper(admission_flag) LIKE '%URGENT CARE%') AS urgent_care_utilization
FROM latest_lines GROUP BY ALL
