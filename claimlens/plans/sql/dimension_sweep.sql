-- Dimension sweep: top 10 per tenant and dimension under top spending (seven dimensions) and the
-- monthly surge and quarterly emerging presets, each with infinite growth dropped and kept.
WITH a AS (
    SELECT *, 'top_spending' AS analysis FROM ranked_presets
    WHERE preset = 'top_spending'
      AND dimension IN ('icd_level_1', 'icd_level_2', 'chronic', 'trigger', 'procedure', 'facility', 'drug_class')
    UNION ALL SELECT *, preset FROM ranked_presets WHERE preset IN ('surge_monthly', 'emerging_quarterly') AND NOT is_infinite
    UNION ALL SELECT *, preset || '_with_infinity' FROM ranked_presets WHERE preset IN ('surge_monthly', 'emerging_quarterly')
)
SELECT * FROM (
    SELECT eg_nid, analysis, dimension,
           CAST(row_number() OVER (PARTITION BY eg_nid, analysis, dimension ORDER BY k1 DESC NULLS LAST, k2 DESC NULLS LAST, cohort_name) AS INTEGER) AS rank,
           cohort_name, recent AS value_recent, baseline AS value_baseline, pct_increase
    FROM a
) WHERE rank <= 10
