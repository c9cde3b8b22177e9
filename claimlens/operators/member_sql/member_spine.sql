-- Distinct (tenant, plan year, member) over all medical and pharmacy rows.
WITH rows AS (
    SELECT eg_nid, person_id, service_period_start_date AS s, service_period_end_date AS e FROM medical_cost
    UNION ALL SELECT eg_nid, person_id, fill_date, fill_date FROM rx_drug_and_cost
),
y AS (SELECT *, CASE WHEN s >= make_date(year(s), 3, 1) THEN year(s) ELSE year(s) - 1 END AS py FROM rows)
SELECT DISTINCT eg_nid,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e <= CAST(make_date(py + 1, 3, 1) - INTERVAL 1 DAY AS DATE)
            THEN strftime(make_date(py, 3, 1), '%Y-%m-%d') || '_'
                 || strftime(CAST(make_date(py + 1, 3, 1) - INTERVAL 1 DAY AS DATE), '%Y-%m-%d') END AS plan_year,
       person_id AS member_unique_id
FROM y
