-- Per spine row with a plan year: the care-gap rules whose records are dated within the plan year.
WITH s AS (
    SELECT *, CAST(substring(plan_year, 1, 10) AS DATE) AS py_start, CAST(substring(plan_year, 12) AS DATE) AS py_end
    FROM member_spine WHERE plan_year IS NOT NULL
)
SELECT s.eg_nid, s.plan_year, s.member_unique_id,
       coalesce(list_sort(list(d.rule_id) FILTER (WHERE d.rule_id IS NOT NULL)), []::VARCHAR[]) AS rule_ids,
       coalesce(strftime(max(d.service_date), '%Y-%m-%d'), '') AS max_claim_date
FROM s LEFT JOIN caregap_details d
  ON d.eg_nid = s.eg_nid AND d.member_unique_id = s.member_unique_id AND d.service_date BETWEEN s.py_start AND s.py_end
GROUP BY ALL
