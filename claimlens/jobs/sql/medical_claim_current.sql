-- Each claim line's newest known value of every column, the largest where load times are equal.
SELECT claim_line_id, count(*) AS deliveries, max(ingested_at) AS ingested_at,
       max({'at': ingested_at, 'v': claim_id}) FILTER (claim_id IS NOT NULL).v AS claim_id,
       max({'at': ingested_at, 'v': eg_nid}) FILTER (eg_nid IS NOT NULL).v AS eg_nid,
       max({'at': ingested_at, 'v': person_id}) FILTER (person_id IS NOT NULL).v AS person_id,
       max({'at': ingested_at, 'v': claim_status}) FILTER (claim_status IS NOT NULL).v AS claim_status,
       max({'at': ingested_at, 'v': benifit_amount}) FILTER (benifit_amount IS NOT NULL).v AS benefit_amount,
       max({'at': ingested_at, 'v': total_paid_amount}) FILTER (total_paid_amount IS NOT NULL).v AS total_paid_amount,
       max({'at': ingested_at, 'v': service_period_start_date}) FILTER (service_period_start_date IS NOT NULL).v AS service_period_start_date,
       max({'at': ingested_at, 'v': service_period_end_date}) FILTER (service_period_end_date IS NOT NULL).v AS service_period_end_date,
       max({'at': ingested_at, 'v': date_of_birth}) FILTER (date_of_birth IS NOT NULL).v AS date_of_birth,
       max({'at': ingested_at, 'v': gender_source_value}) FILTER (gender_source_value IS NOT NULL).v AS gender_source_value,
       max({'at': ingested_at, 'v': relationship_desc}) FILTER (relationship_desc IS NOT NULL).v AS relationship_desc,
       max({'at': ingested_at, 'v': pos_desc}) FILTER (pos_desc IS NOT NULL).v AS pos_desc,
       max({'at': ingested_at, 'v': admission_flag}) FILTER (admission_flag IS NOT NULL).v AS admission_flag,
       max({'at': ingested_at, 'v': surgical_flag}) FILTER (surgical_flag IS NOT NULL).v AS surgical_flag,
       max({'at': ingested_at, 'v': service_year}) FILTER (service_year IS NOT NULL).v AS service_year
FROM medical_cost GROUP BY claim_line_id
