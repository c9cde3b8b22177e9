-- Total paid amount per member over medical and pharmacy rows of the latest rolling year.
SELECT eg_nid, person_id, CAST(coalesce(sum(total_paid_amount), 0) AS DECIMAL(28, 4)) AS cost
FROM (
    SELECT eg_nid, person_id, service_period_start_date AS d, total_paid_amount FROM medical_cost
    UNION ALL SELECT eg_nid, person_id, fill_date, total_paid_amount FROM rx_drug_and_cost
) JOIN latest_periods USING (eg_nid)
WHERE d > period_start AND d <= period_end
GROUP BY eg_nid, person_id
