-- One repaired care-gap record per tenant, plan year, member and known rule.
WITH g AS (
    SELECT DISTINCT eg_nid, plan_year, member_unique_id, member_gender, rule_id,
           CASE WHEN flag = 'Met' THEN 'met' ELSE flag END AS flag, pcp_met, provider_met, admission_met
    FROM caregap_feed
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY eg_nid, plan_year, member_unique_id, rule_id
            ORDER BY flag NULLS FIRST, pcp_met NULLS FIRST, provider_met NULLS FIRST, admission_met NULLS FIRST) AS rn
        FROM g
    ) WHERE rn = 1
)
SELECT b.eg_nid, b.plan_year, b.member_unique_id, b.rule_id, b.pcp_met AS provider_npi,
       b.provider_met AS provider_speciality, b.admission_met, b.flag, r.measure,
       replace(r.sub_measure, chr(65533), '') AS sub_measure, r.individual_measures,
       CASE WHEN r.chronic_disease IS NULL THEN []::VARCHAR[] ELSE [r.chronic_disease] END AS chronic_disease,
       r.url AS measure_url, CAST(substring(b.plan_year, 12) AS DATE) AS service_date
FROM best b JOIN caregap_rules r USING (rule_id)
