-- Hospital stays with readmissions and cost, over the relation medical_claim_current.
WITH fills AS (
    SELECT claim_id,
           max({'at': ingested_at, 'v': eg_nid}) FILTER (eg_nid IS NOT NULL).v AS eg_nid,
           max({'at': ingested_at, 'v': person_id}) FILTER (person_id IS NOT NULL).v AS person_id,
           max({'at': ingested_at, 'v': fill_date}) FILTER (fill_date IS NOT NULL).v AS fill_date,
           max({'at': ingested_at, 'v': total_paid_amount}) FILTER (total_paid_amount IS NOT NULL).v AS total_paid_amount
    FROM rx_drug_and_cost GROUP BY claim_id
),
paid AS (
    SELECT eg_nid, person_id, service_period_start_date AS d, total_paid_amount AS a FROM medical_claim_current
    UNION ALL SELECT eg_nid, person_id, fill_date, total_paid_amount FROM fills
),
inpatient AS (
    SELECT eg_nid, person_id, claim_id, service_period_start_date AS s,
           greatest(service_period_start_date, coalesce(service_period_end_date, service_period_start_date)) AS e
    FROM medical_claim_current
    WHERE upper(admission_flag) LIKE '%IN PATIENT%' AND service_period_start_date <> DATE '1900-01-01'
),
-- A stay begins at a line that no other line reaches, and ends at the last day before the next beginning.
begins AS (
    SELECT DISTINCT eg_nid, person_id, s AS admitted FROM inpatient i
    WHERE NOT EXISTS (
        SELECT 1 FROM inpatient o WHERE o.eg_nid = i.eg_nid AND o.person_id = i.person_id AND o.s < i.s AND o.e >= i.s - 1
    )
),
numbered AS (SELECT *, lead(admitted) OVER (PARTITION BY eg_nid, person_id ORDER BY admitted) AS following FROM begins),
stays AS (
    SELECT b.eg_nid, b.person_id, admitted, following, max(e) AS discharged, count(DISTINCT claim_id) AS claims
    FROM numbered b JOIN inpatient i
        ON i.eg_nid = b.eg_nid AND i.person_id = b.person_id AND i.s >= admitted AND (following IS NULL OR i.s < following)
    GROUP BY ALL
)
SELECT s.eg_nid, s.person_id, admitted, discharged, claims, coalesce(following - discharged <= 30, false) AS readmitted,
       CAST(coalesce(sum(a) FILTER (d <= discharged), 0) AS DECIMAL(28, 4)) AS stay_cost,
       CAST(coalesce(sum(a) FILTER (d > discharged), 0) AS DECIMAL(28, 4)) AS followup_cost
FROM stays s LEFT JOIN paid p ON p.eg_nid = s.eg_nid AND p.person_id = s.person_id AND d BETWEEN admitted AND discharged + 90
GROUP BY s.eg_nid, s.person_id, admitted, discharged, claims, following
