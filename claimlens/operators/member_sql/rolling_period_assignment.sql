-- Each distinct tenant claim date in its 12-month period counted back from the tenant's newest date.
WITH d AS (
    SELECT DISTINCT eg_nid, claim_date FROM (
        SELECT eg_nid, service_period_start_date AS claim_date FROM medical_cost
        UNION ALL SELECT eg_nid, fill_date FROM rx_drug_and_cost
    ) WHERE claim_date IS NOT NULL
),
a AS (SELECT eg_nid, max(claim_date) AS anchor FROM d GROUP BY 1),
k AS (
    SELECT d.eg_nid, d.claim_date, a.anchor, p.k
    FROM d JOIN a USING (eg_nid), range(0, 200) p(k)
    WHERE CAST(a.anchor - to_months(CAST((p.k + 1) * 12 AS INTEGER)) AS DATE) < d.claim_date
      AND d.claim_date <= CAST(a.anchor - to_months(CAST(p.k * 12 AS INTEGER)) AS DATE)
)
SELECT eg_nid, claim_date, CAST(k AS INTEGER) AS period_index,
       CAST(anchor - to_months(CAST((k + 1) * 12 AS INTEGER)) AS DATE) AS period_start,
       CAST(anchor - to_months(CAST(k * 12 AS INTEGER)) AS DATE) AS period_end,
       strftime(CAST(anchor - to_months(CAST((k + 1) * 12 AS INTEGER)) AS DATE), '%Y-%m-%d') || '_'
           || strftime(CAST(anchor - to_months(CAST(k * 12 AS INTEGER)) AS DATE), '%Y-%m-%d') AS period,
       k = 0 AS is_latest
FROM k
