-- Sorted distinct '<tenant>_<yyyy>_<mm>' prefixes per tenant.
WITH p AS (
    SELECT DISTINCT eg_nid || '_' || strftime(d, '%Y') || '_' || strftime(d, '%m') AS prefix
    FROM (SELECT eg_nid, service_period_start_date AS d FROM medical_cost
          UNION ALL SELECT eg_nid, fill_date FROM rx_drug_and_cost)
    WHERE d IS NOT NULL
)
SELECT split_part(prefix, '_', 1) AS emp_id, list_sort(list(prefix)) AS prefixes,
       min(prefix) AS first_period, max(prefix) AS last_period
FROM p GROUP BY 1
