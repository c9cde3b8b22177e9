-- Plan year (March 1 to the last day of February) that wholly contains each line or claim.
WITH rows AS (
    SELECT DISTINCT 'medical' AS source, claim_line_id AS claim_key, service_period_start_date AS start_date,
           service_period_end_date AS end_date FROM medical_cost
    UNION ALL
    SELECT DISTINCT 'rx', claim_id, fill_date, fill_date FROM rx_drug_and_cost
),
y AS (
    SELECT *, CASE WHEN start_date >= make_date(year(start_date), 3, 1) THEN year(start_date) ELSE year(start_date) - 1 END AS py
    FROM rows
)
SELECT source, claim_key, start_date, end_date,
       CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL
                 AND end_date <= CAST(make_date(py + 1, 3, 1) - INTERVAL 1 DAY AS DATE)
            THEN strftime(make_date(py, 3, 1), '%Y-%m-%d') || '_'
                 || strftime(CAST(make_date(py + 1, 3, 1) - INTERVAL 1 DAY AS DATE), '%Y-%m-%d') END AS plan_year
FROM y
