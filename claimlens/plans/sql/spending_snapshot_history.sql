-- The stored snapshot history after the insights report has run at each date (report_1, report_2,
-- report_3 hold the report at run dates date_1 < date_2 < date_3), with previous dates and rank trends.
WITH history AS (
    SELECT *, (SELECT d FROM date_1) AS reference_date FROM report_1
    UNION ALL
    SELECT *, (SELECT d FROM date_2) AS reference_date FROM report_2
    UNION ALL
    SELECT *, (SELECT d FROM date_3) AS reference_date FROM report_3
),
previous AS (
    SELECT h.*,
           (SELECT max(p.reference_date) FROM history p
            WHERE p.eg_nid = h.eg_nid AND p.analysis_type = h.analysis_type
              AND p.reference_date < h.reference_date) AS previous_reference_date
    FROM history h
),
positions AS (
    SELECT eg_nid, analysis_type, reference_date, cohort_name, max(rank) AS previous_rank
    FROM history GROUP BY ALL
)
SELECT p.eg_nid, p.analysis_type, p.reference_date, p.previous_reference_date, p.rank, p.cohort_name, p.value,
       CASE WHEN p.previous_reference_date IS NULL THEN 'neutral'
            WHEN q.previous_rank IS NULL OR p.rank < q.previous_rank THEN 'increasing'
            WHEN p.rank > q.previous_rank THEN 'decreasing'
            ELSE 'neutral' END AS cohort_trend
FROM previous p
LEFT JOIN positions q
  ON q.eg_nid = p.eg_nid AND q.analysis_type = p.analysis_type
 AND q.reference_date = p.previous_reference_date AND q.cohort_name = p.cohort_name
