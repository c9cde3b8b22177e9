-- The clean medical line table: one row per distinct full delivered row, benifit_amount as benefit_amount.
SELECT DISTINCT claim_line_id, claim_id, eg_nid, person_id, claim_status, benifit_amount AS benefit_amount,
       total_paid_amount, service_period_start_date, service_period_end_date, date_of_birth,
       gender_source_value, relationship_desc, pos_desc, admission_flag, surgical_flag, ingested_at, service_year
FROM medical_cost
