-- The ten costliest cohorts of the latest year per tenant, member cost tier and dimension.
-- The relation member_cohort_claims has "tenant|member" as its tenant.
WITH claims AS (
    SELECT p.eg_nid, CAST(split_part(c.eg_nid, '|', -1) AS BIGINT) AS person_id, dimension, cohort_name, claim_amount
    FROM member_cohort_claims c JOIN latest_periods p
        ON p.eg_nid = left(c.eg_nid, length(c.eg_nid) - length(split_part(c.eg_nid, '|', -1)) - 1)
        AND c.claim_date > p.period_start AND c.claim_date <= p.period_end
    WHERE trim(cohort_name, chr(9) || chr(10) || chr(32) || chr(160)) NOT IN ('*', 'None')
),
sums AS (
    SELECT eg_nid, cost_id, dimension, cohort_name, coalesce(sum(claim_amount), 0) AS spend, count(DISTINCT person_id) AS members
    FROM claims JOIN cost_tier USING (eg_nid, person_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eg_nid, cost_id, dimension ORDER BY spend DESC, cohort_name) AS rank FROM sums
)
SELECT r.*, CAST(spend AS DOUBLE) / n AS spend_per_member
FROM ranked r JOIN (SELECT eg_nid, cost_id, count(*) AS n FROM cost_tier GROUP BY ALL) USING (eg_nid, cost_id)
WHERE rank <= 10
