-- The top mover: monthly-surge top-10 lists (infinity dropped) at two reference dates, stacked,
-- and the single row with the largest growth, with its report line.
WITH ranked AS (
    SELECT eg_nid, dimension, cohort_name, pct_increase,
           row_number() OVER (PARTITION BY eg_nid, dimension ORDER BY k1 DESC NULLS LAST, k2 DESC NULLS LAST, cohort_name) AS rk
    FROM presets_old WHERE preset = 'surge_monthly' AND NOT is_infinite
    UNION ALL
    SELECT eg_nid, dimension, cohort_name, pct_increase,
           row_number() OVER (PARTITION BY eg_nid, dimension ORDER BY k1 DESC NULLS LAST, k2 DESC NULLS LAST, cohort_name) AS rk
    FROM presets_new WHERE preset = 'surge_monthly' AND NOT is_infinite
)
SELECT eg_nid, dimension, cohort_name, pct_increase,
       printf('%s---%.2f%%', cohort_name, round(pct_increase, 2)) AS line
FROM ranked WHERE rk <= 10
ORDER BY pct_increase DESC NULLS LAST, cohort_name, eg_nid, dimension
LIMIT 1
