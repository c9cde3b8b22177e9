-- Quarterly emerging: last-3-month average against the 24-month monthly average (R excluded), R = 2026-03-31.
WITH recent AS (
    SELECT eg_nid, dimension, cohort_name, CAST(coalesce(sum(claim_amount), 0) AS DOUBLE) / 3 AS last_3m_avg_spend
    FROM cohort_claims WHERE claim_date BETWEEN DATE '2026-03-31' - 90 AND DATE '2026-03-31'
    GROUP BY ALL
),
base AS (
    SELECT eg_nid, dimension, cohort_name, CAST(coalesce(sum(claim_amount), 0) AS DOUBLE) / 24 AS avg_24m_spend
    FROM cohort_claims
    WHERE claim_date >= CAST(date_trunc('month', DATE '2026-03-31' - 730) AS DATE) AND claim_date < DATE '2026-03-31'
    GROUP BY ALL
),
growth AS (
    SELECT r.eg_nid, r.dimension, r.cohort_name, r.last_3m_avg_spend, b.avg_24m_spend,
           CASE WHEN b.avg_24m_spend IS NULL OR b.avg_24m_spend = 0 THEN 'Infinity'::DOUBLE
                ELSE (r.last_3m_avg_spend - b.avg_24m_spend) / b.avg_24m_spend * 100 END AS pct_increase
    FROM recent r LEFT JOIN base b USING (eg_nid, dimension, cohort_name)
    WHERE r.last_3m_avg_spend > 0
)
SELECT * FROM (
    SELECT eg_nid, dimension,
           CAST(row_number() OVER (PARTITION BY eg_nid, dimension
                ORDER BY pct_increase DESC, last_3m_avg_spend DESC, cohort_name) AS INTEGER) AS rank,
           cohort_name, last_3m_avg_spend, avg_24m_spend, pct_increase
    FROM growth WHERE pct_increase <> 'Infinity'::DOUBLE
) WHERE rank <= 3
