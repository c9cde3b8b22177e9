-- Per latest-period member, distinct emergency, urgent-care, inpatient or surgical outpatient claims.
SELECT eg_nid, person_id,
       count(DISTINCT claim_id) FILTER (WHERE upper(admission_flag) LIKE '%EMERGENCY%'
           OR upper(admission_flag) LIKE '%URGENT CARE%' OR upper(admission_flag) LIKE '%IN PATIENT%'
           OR (upper(admission_flag) LIKE '%OUT PATIENT%' AND upper(surgical_flag) LIKE '%SURGICAL%')) AS total_utilized
FROM latest_lines GROUP BY ALL
