-- Per tenant and chronic disease: members by the year of their first diagnosis, and the latest-year cost of the new ones.
WITH onsets AS (
    SELECT m.eg_nid, m.person_id, k.disease, min(m.service_period_start_date) AS onset
    FROM medical_cost m
    JOIN (
        SELECT claim_line_id, unnest([condition_1_source_value, condition_2_source_value,
                                      condition_3_source_value, condition_4_source_value]) AS code
        FROM medical_diagnosis
    ) d USING (claim_line_id)
    JOIN chronic_dictionary_long k USING (code)
    WHERE m.service_period_start_date <> DATE '1900-01-01'
    GROUP BY ALL
)
SELECT eg_nid, disease, count(*) AS members,
       count(*) FILTER (onset > period_end - INTERVAL 12 MONTH AND onset <= period_end) AS new_members,
       count(*) FILTER (onset > period_end - INTERVAL 24 MONTH AND onset <= period_end - INTERVAL 12 MONTH) AS prior_new_members,
       CAST(coalesce(sum(cost) FILTER (onset > period_end - INTERVAL 12 MONTH AND onset <= period_end), 0) AS DECIMAL(28, 4)) AS new_member_cost
FROM onsets JOIN latest_periods USING (eg_nid) LEFT JOIN member_cost USING (eg_nid, person_id)
GROUP BY eg_nid, disease
