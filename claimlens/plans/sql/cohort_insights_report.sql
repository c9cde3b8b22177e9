-- The insights report: shortlists of four dimensions under three analyses, cleaned, top 3 per tenant and type.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eg_nid, dimension, preset ORDER BY k1 DESC NULLS LAST, k2 DESC NULLS LAST, cohort_name) AS rk
    FROM ranked_presets
    WHERE dimension IN ('icd_level_2', 'procedure', 'drug_class', 'speciality')
      AND (preset IN ('top_spending', 'surge') OR (preset = 'emerging' AND NOT is_infinite))
),
short AS (
    SELECT eg_nid,
           CASE preset WHEN 'top_spending' THEN 'top spending' WHEN 'surge' THEN 'surge in spending' ELSE 'emerging spending' END AS analysis_type,
           dimension,
           regexp_replace(cohort_name,
               '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS cohort_name,
           CASE WHEN preset = 'top_spending' THEN recent ELSE pct_increase END AS value
    FROM ranked
    WHERE rk <= CASE preset
        WHEN 'top_spending' THEN CASE dimension WHEN 'icd_level_2' THEN 5 WHEN 'procedure' THEN 6 WHEN 'drug_class' THEN 5 ELSE 6 END
        WHEN 'surge' THEN CASE dimension WHEN 'procedure' THEN 11 ELSE 10 END
        ELSE CASE dimension WHEN 'speciality' THEN 11 ELSE 10 END END
)
SELECT * FROM (
    SELECT eg_nid, analysis_type,
           CAST(row_number() OVER (PARTITION BY eg_nid, analysis_type ORDER BY value DESC NULLS LAST, cohort_name, dimension) AS INTEGER) AS rank,
           dimension, cohort_name, value
    FROM short WHERE cohort_name NOT IN ('*', 'None')
) WHERE rank <= 3
