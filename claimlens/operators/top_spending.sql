-- Top 3 cohorts by spend per tenant and dimension in [first of month(R - 730d), R], R = 2026-03-31.
WITH spend AS (
    SELECT eg_nid, dimension, cohort_name, CAST(coalesce(sum(claim_amount), 0) AS DOUBLE) AS spend
    FROM cohort_claims
    WHERE claim_date BETWEEN CAST(date_trunc('month', DATE '2026-03-31' - 730) AS DATE) AND DATE '2026-03-31'
    GROUP BY ALL
)
SELECT * FROM (
    SELECT eg_nid, dimension,
           CAST(row_number() OVER (PARTITION BY eg_nid, dimension ORDER BY spend DESC, cohort_name) AS INTEGER) AS rank,
           cohort_name, spend
    FROM spend
) WHERE rank <= 3
