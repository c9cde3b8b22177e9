-- Leaderboard of 'top spending': top 10 per dimension over all 13, cleaned, top 3 per tenant.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eg_nid, dimension ORDER BY k1 DESC NULLS LAST, k2 DESC NULLS LAST, cohort_name) AS rk
    FROM ranked_presets WHERE preset = 'top_spending'
),
short AS (
    SELECT eg_nid, dimension,
           regexp_replace(cohort_name,
               '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS cohort_name,
           recent AS value
    FROM ranked WHERE rk <= 10
)
SELECT * FROM (
    SELECT eg_nid,
           CAST(row_number() OVER (PARTITION BY eg_nid ORDER BY value DESC NULLS LAST, cohort_name, dimension) AS INTEGER) AS rank,
           dimension, cohort_name, value
    FROM short WHERE cohort_name NOT IN ('*', 'None')
) WHERE rank <= 3
