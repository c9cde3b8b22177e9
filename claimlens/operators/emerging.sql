-- Emerging: last-year monthly average against the 3-year monthly average (R excluded), R = 2026-03-31, top 3.
WITH gate AS (
    SELECT eg_nid, dimension FROM cohort_claims GROUP BY ALL
    HAVING min(claim_date) <= DATE '2026-03-31' - 730
),
recent AS (
    SELECT eg_nid, dimension, cohort_name, CAST(coalesce(sum(claim_amount), 0) AS DOUBLE) / 12 AS avg_1y_spend
    FROM cohort_claims WHERE claim_date BETWEEN DATE '2026-03-31' - 365 AND DATE '2026-03-31'
    GROUP BY ALL
),
base AS (
    SELECT eg_nid, dimension, cohort_name, CAST(coalesce(sum(claim_amount), 0) AS DOUBLE) / 36 AS avg_3y_spend
    FROM cohort_claims WHERE claim_date >= DATE '2026-03-31' - 1095 AND claim_date < DATE '2026-03-31'
    GROUP BY ALL
),
growth AS (
    SELECT r.eg_nid, r.dimension, r.cohort_name, r.avg_1y_spend, b.avg_3y_spend,
           CASE WHEN b.avg_3y_spend IS NULL OR b.avg_3y_spend = 0 THEN 'Infinity'::DOUBLE
                ELSE (r.avg_1y_spend - b.avg_3y_spend) / b.avg_3y_spend * 100 END AS pct_increase
    FROM recent r JOIN gate USING (eg_nid, dimension)
    LEFT JOIN base b USING (eg_nid, dimension, cohort_name)
    WHERE r.avg_1y_spend > 0
)
SELECT * FROM (
    SELECT eg_nid, dimension,
           CAST(row_number() OVER (PARTITION BY eg_nid, dimension
                ORDER BY avg_1y_spend DESC, pct_increase DESC, cohort_name) AS INTEGER) AS rank,
           cohort_name, avg_1y_spend, avg_3y_spend, pct_increase
    FROM growth WHERE pct_increase <> 'Infinity'::DOUBLE
) WHERE rank <= 3
