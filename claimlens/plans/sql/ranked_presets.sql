-- Every cohort of every tenant and dimension ranked under the five spend presets (R = 2026-03-31),
-- with no limit: preset, rank, cohort_name, recent, baseline, pct_increase, is_infinite.
WITH r AS (SELECT DATE '2026-03-31' AS d),
gate AS (
    SELECT eg_nid, dimension, coalesce(min(claim_date) <= (SELECT d FROM r) - 730, false) AS passes
    FROM cohort_claims GROUP BY ALL
),
sums AS (
    SELECT eg_nid, dimension, cohort_name,
        sum(claim_amount) FILTER (WHERE claim_date BETWEEN CAST(date_trunc('month', (SELECT d FROM r) - 730) AS DATE) AND (SELECT d FROM r)) AS s24,
        count(*) FILTER (WHERE claim_date BETWEEN CAST(date_trunc('month', (SELECT d FROM r) - 730) AS DATE) AND (SELECT d FROM r)) AS n24,
        sum(claim_amount) FILTER (WHERE claim_date >= CAST(date_trunc('month', (SELECT d FROM r) - 730) AS DATE) AND claim_date < (SELECT d FROM r)) AS s24x,
        count(*) FILTER (WHERE claim_date >= CAST(date_trunc('month', (SELECT d FROM r) - 730) AS DATE) AND claim_date < (SELECT d FROM r)) AS n24x,
        sum(claim_amount) FILTER (WHERE claim_date BETWEEN (SELECT d FROM r) - 30 AND (SELECT d FROM r)) AS s30,
        sum(claim_amount) FILTER (WHERE claim_date BETWEEN (SELECT d FROM r) - 90 AND (SELECT d FROM r)) AS s90,
        sum(claim_amount) FILTER (WHERE claim_date BETWEEN (SELECT d FROM r) - 365 AND (SELECT d FROM r)) AS s365,
        sum(claim_amount) FILTER (WHERE claim_date BETWEEN (SELECT d FROM r) - 1095 AND (SELECT d FROM r)) AS s3y,
        count(*) FILTER (WHERE claim_date BETWEEN (SELECT d FROM r) - 1095 AND (SELECT d FROM r)) AS n3y,
        sum(claim_amount) FILTER (WHERE claim_date >= (SELECT d FROM r) - 1095 AND claim_date < (SELECT d FROM r)) AS s3yx,
        count(*) FILTER (WHERE claim_date >= (SELECT d FROM r) - 1095 AND claim_date < (SELECT d FROM r)) AS n3yx
    FROM cohort_claims GROUP BY ALL
),
m AS (
    SELECT s.*, g.passes,
        CASE WHEN n24 > 0 THEN CAST(coalesce(s24, 0) AS DOUBLE) END AS spend,
        CAST(s30 AS DOUBLE) AS r30, CAST(s90 AS DOUBLE) / 3 AS r90, CAST(s365 AS DOUBLE) / 12 AS r365,
        CASE WHEN n3y > 0 THEN CAST(coalesce(s3y, 0) AS DOUBLE) / 36 END AS b3y,
        CASE WHEN n3yx > 0 THEN CAST(coalesce(s3yx, 0) AS DOUBLE) / 36 END AS b3yx,
        CASE WHEN n24 > 0 THEN CAST(coalesce(s24, 0) AS DOUBLE) / 24 END AS b24,
        CASE WHEN n24x > 0 THEN CAST(coalesce(s24x, 0) AS DOUBLE) / 24 END AS b24x
    FROM sums s JOIN gate g USING (eg_nid, dimension)
),
p AS (
    SELECT eg_nid, dimension, cohort_name, 'top_spending' AS preset, spend AS recent, NULL::DOUBLE AS baseline,
           NULL::DOUBLE AS pct, spend AS k1, NULL::DOUBLE AS k2 FROM m WHERE spend IS NOT NULL
    UNION ALL
    SELECT eg_nid, dimension, cohort_name, 'surge', r90, b3y, NULL, NULL, NULL FROM m WHERE passes AND r90 > 0
    UNION ALL
    SELECT eg_nid, dimension, cohort_name, 'emerging', r365, b3yx, NULL, NULL, NULL FROM m WHERE passes AND r365 > 0
    UNION ALL
    SELECT eg_nid, dimension, cohort_name, 'surge_monthly', r30, b24, NULL, NULL, NULL FROM m WHERE r30 > 0
    UNION ALL
    SELECT eg_nid, dimension, cohort_name, 'emerging_quarterly', r90, b24x, NULL, NULL, NULL FROM m WHERE r90 > 0
),
g AS (
    SELECT eg_nid, dimension, cohort_name, preset, recent, baseline,
        CASE WHEN preset = 'top_spending' THEN NULL
             WHEN baseline IS NULL OR baseline = 0 THEN 'Infinity'::DOUBLE
             ELSE (recent - baseline) / baseline * 100 END AS pct_increase
    FROM p
)
SELECT *, pct_increase = 'Infinity'::DOUBLE AS is_infinite,
    CASE preset WHEN 'top_spending' THEN recent WHEN 'surge' THEN recent WHEN 'emerging' THEN recent
                ELSE pct_increase END AS k1,
    CASE preset WHEN 'surge' THEN pct_increase WHEN 'emerging' THEN pct_increase
                WHEN 'emerging_quarterly' THEN recent END AS k2
FROM g
