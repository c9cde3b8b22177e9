-- Earliest and latest medical service start or pharmacy fill date per tenant.
SELECT eg_nid, min(d) AS min_claim_date, max(d) AS max_claim_date
FROM (SELECT eg_nid, service_period_start_date AS d FROM medical_cost
      UNION ALL SELECT eg_nid, fill_date FROM rx_drug_and_cost)
GROUP BY eg_nid
