-- Exact spend and claim rows per tenant, dimension, cohort and calendar month.
SELECT eg_nid, dimension, cohort_name, CAST(date_trunc('month', claim_date) AS DATE) AS month,
       CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(28, 4)) AS spend, count(*) AS claim_rows
FROM cohort_claims WHERE claim_date IS NOT NULL GROUP BY ALL
