-- Medical lines and pharmacy claims stacked for the member job.
SELECT 'medical' AS claim_type, eg_nid AS group_number, person_id AS member_unique_id, claim_id, claim_line_id,
       service_period_start_date AS service_from_date, service_period_end_date AS service_to_date,
       total_paid_amount, admission_flag, surgical_flag
FROM medical_cost
UNION ALL
SELECT 'rx', eg_nid, person_id, claim_id, NULL, fill_date, fill_date, total_paid_amount, NULL, NULL
FROM rx_drug_and_cost
