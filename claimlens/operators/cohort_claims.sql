-- Cohort claims of all 13 dimensions, written independently of the Spark plan
-- as a check of it.  Reads the claim tables as views named after them.
WITH
lc AS (SELECT DISTINCT claim_line_id, eg_nid, benifit_amount FROM medical_cost),
cc AS (
    SELECT DISTINCT claim_id, eg_nid, claim_status, benifit_amount, service_period_start_date
    FROM medical_cost WHERE claim_status IS DISTINCT FROM 'Rejected'
),
rc AS (SELECT DISTINCT claim_id, eg_nid, paid_amount, paid_date FROM rx_drug_and_cost),
dx AS (SELECT * FROM medical_diagnosis WHERE claim_status IS DISTINCT FROM 'Rejected'),
l1 AS (
    SELECT DISTINCT claim_line_id, claim_status, service_period_start_date AS claim_date,
           condition_1_level1_desc AS label
    FROM dx
    WHERE condition_1_level1_desc IS DISTINCT FROM 'Factors influencing health status and contact with health services'
),
l2 AS (
    SELECT DISTINCT claim_line_id, claim_status, service_period_start_date AS claim_date,
           condition_1_level2_desc AS label
    FROM dx
    WHERE coalesce(lower(regexp_replace(condition_1_level2_desc,
        '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g')) <> 'persons encountering health services for examinations', true)
),
ch AS (
    SELECT DISTINCT claim_line_id, claim_status, claim_date, substring(item, 2, length(item) - 2) AS label
    FROM (
        SELECT claim_line_id, claim_status, service_period_start_date AS claim_date,
               unnest(regexp_extract_all(coalesce(chronic_disease__1, ''), '''[^'']*''|"[^"]*"')) AS item
        FROM dx
    )
),
tr AS (
    SELECT DISTINCT claim_line_id, claim_status, service_period_start_date AS claim_date, trigger_level2_1 AS label
    FROM dx WHERE trigger_level2_1 IS NOT NULL AND trigger_level2_1 <> 'None'
),
pr AS (
    SELECT DISTINCT claim_line_id, claim_status, service_period_start_date AS claim_date, type_of_service AS label
    FROM medical_procedure WHERE claim_status IS DISTINCT FROM 'Rejected'
),
line_labels AS (
    SELECT 'icd_level_1' AS dimension, * FROM l1
    UNION ALL SELECT 'icd_level_2', * FROM l2
    UNION ALL SELECT 'chronic', * FROM ch
    UNION ALL SELECT 'trigger', * FROM tr
    UNION ALL SELECT 'procedure', * FROM pr
),
mc AS (SELECT * FROM medical_cost WHERE claim_status IS DISTINCT FROM 'Rejected'),
fac AS (SELECT DISTINCT claim_line_id, eg_nid, benifit_amount, claim_status, service_period_start_date, pos_desc FROM mc),
age AS (
    SELECT DISTINCT claim_line_id, eg_nid, claim_status, benifit_amount, service_period_start_date, date_of_birth
    FROM mc WHERE date_of_birth IS NOT NULL
),
gen AS (SELECT DISTINCT claim_line_id, eg_nid, claim_status, benifit_amount, service_period_start_date, gender_source_value FROM mc),
rel AS (SELECT DISTINCT claim_line_id, eg_nid, claim_status, benifit_amount, service_period_start_date, relationship_desc FROM mc),
mp AS (SELECT DISTINCT claim_id, provider_name FROM medical_provider),
sp AS (SELECT DISTINCT claim_id, provider_speciality_desc FROM medical_provider),
dc AS (
    SELECT DISTINCT claim_id, claim_status, substring(item, 2, length(item) - 2) AS label
    FROM (
        SELECT claim_id, claim_status, unnest(regexp_extract_all(coalesce(atc_level2_name, ''), '''[^'']*''|"[^"]*"')) AS item
        FROM rx_diagnosis WHERE claim_status IS DISTINCT FROM 'Rejected'
    )
),
rp AS (SELECT DISTINCT claim_id, claim_status, prescriber_name FROM rx_provider WHERE claim_status IS DISTINCT FROM 'Rejected')
SELECT lc.eg_nid, l.dimension, coalesce(l.label, 'None') AS cohort_name, l.claim_date, lc.benifit_amount AS claim_amount
FROM line_labels l JOIN lc USING (claim_line_id)
UNION ALL
SELECT eg_nid, 'facility', coalesce(pos_desc, 'None'), service_period_start_date, benifit_amount FROM fac
UNION ALL
SELECT eg_nid, 'age',
       CASE
           WHEN year(service_period_start_date) - year(date_of_birth) BETWEEN 0 AND 18 THEN '0-18'
           WHEN year(service_period_start_date) - year(date_of_birth) BETWEEN 19 AND 26 THEN '19-26'
           WHEN year(service_period_start_date) - year(date_of_birth) BETWEEN 27 AND 40 THEN '27-40'
           WHEN year(service_period_start_date) - year(date_of_birth) BETWEEN 41 AND 64 THEN '41-64'
           ELSE '65+'
       END,
       service_period_start_date, benifit_amount
FROM age
UNION ALL
SELECT eg_nid, 'gender', coalesce(gender_source_value, 'None'), service_period_start_date, benifit_amount FROM gen
UNION ALL
SELECT eg_nid, 'relationship', coalesce(relationship_desc, 'None'), service_period_start_date, benifit_amount FROM rel
UNION ALL
SELECT cc.eg_nid, 'medical_provider', coalesce(mp.provider_name, 'None'), cc.service_period_start_date, cc.benifit_amount
FROM mp JOIN cc USING (claim_id)
UNION ALL
SELECT cc.eg_nid, 'speciality', coalesce(sp.provider_speciality_desc, 'None'), cc.service_period_start_date, cc.benifit_amount
FROM sp JOIN cc USING (claim_id)
UNION ALL
SELECT rc.eg_nid, 'drug_class', coalesce(dc.label, 'None'), rc.paid_date, rc.paid_amount
FROM dc JOIN rc USING (claim_id)
UNION ALL
SELECT rc.eg_nid, 'prescriber', coalesce(rp.prescriber_name, 'None'), rc.paid_date, rc.paid_amount
FROM rp JOIN rc USING (claim_id)
