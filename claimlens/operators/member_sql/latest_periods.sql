-- Per tenant, the latest rolling year (period_start, period_end]: the 12 months up to its newest claim date.
SELECT eg_nid, CAST(max(d) - INTERVAL 12 MONTH AS DATE) AS period_start, max(d) AS period_end
FROM (
    SELECT eg_nid, service_period_start_date AS d FROM medical_cost
    UNION ALL SELECT eg_nid, fill_date FROM rx_drug_and_cost
)
GROUP BY eg_nid HAVING max(d) IS NOT NULL
