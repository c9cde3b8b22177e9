-- Spend of the 36 service months up to 2026-03-31, and its estimate once all claims are in.
WITH rows_taken AS (
    SELECT DISTINCT claim_line_id, eg_nid, claim_status, benifit_amount, service_period_start_date AS s, ingested_at
    FROM medical_cost
    WHERE claim_status IS DISTINCT FROM 'Rejected' AND service_period_start_date BETWEEN DATE '2023-04-01' AND DATE '2026-03-31'
      AND ingested_at < TIMESTAMP '2026-04-01 00:00:00'
),
dated AS (
    SELECT eg_nid, CAST(date_trunc('month', s) AS DATE) AS service_month, benifit_amount,
           greatest(datediff('month', s, CAST(ingested_at AS DATE)), 0) AS lag, datediff('month', s, DATE '2026-03-31') AS age
    FROM rows_taken
),
months AS (SELECT DISTINCT eg_nid, service_month, age FROM dated),
cells AS (
    SELECT m.eg_nid, m.service_month, m.age, l.l, coalesce(sum(d.benifit_amount) FILTER (d.lag <= l.l), 0) AS c
    FROM months m JOIN range(0, 36) l(l) ON l.l <= m.age JOIN dated d USING (eg_nid, service_month)
    GROUP BY ALL
),
factors AS (
    SELECT a.eg_nid, a.l, CASE WHEN sum(a.c) > 0 AND sum(b.c) > 0 THEN CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) ELSE 1 END AS f
    FROM cells a JOIN cells b ON a.eg_nid = b.eg_nid AND a.service_month = b.service_month AND b.l = a.l + 1
    GROUP BY ALL
),
completion AS (
    SELECT c.eg_nid, c.service_month, CAST(c.c AS DECIMAL(28, 4)) AS spend_to_date,
           coalesce((SELECT product(f) FROM factors f WHERE f.eg_nid = c.eg_nid AND f.l >= c.age), 1) AS completion_factor
    FROM cells c WHERE c.l = c.age
)
SELECT *, CAST(spend_to_date AS DOUBLE) * completion_factor AS estimated_spend FROM completion
