-- Whether each tenant's and dimension's claim history reaches back to R - 730 days, R = 2026-03-31.
SELECT eg_nid, dimension, min(claim_date) AS earliest_claim_date,
       coalesce(min(claim_date) <= DATE '2026-03-31' - 730, false) AS passes
FROM cohort_claims GROUP BY ALL
