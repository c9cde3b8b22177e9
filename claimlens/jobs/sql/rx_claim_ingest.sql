-- The clean pharmacy claim table: distinct full rows with the sorted distinct drug classes of the claim's
-- diagnosis rows whose status is not exactly 'Rejected'.
WITH items AS (
    SELECT claim_id, substring(item, 2, length(item) - 2) AS item
    FROM (
        SELECT claim_id, unnest(regexp_extract_all(coalesce(atc_level2_name, ''), '''[^'']*''|"[^"]*"')) AS item
        FROM rx_diagnosis WHERE claim_status IS DISTINCT FROM 'Rejected'
    )
),
classes AS (SELECT claim_id, list_sort(list(DISTINCT item)) AS drug_classes FROM items GROUP BY claim_id)
SELECT r.*, coalesce(c.drug_classes, []::VARCHAR[]) AS drug_classes
FROM (SELECT DISTINCT * FROM rx_drug_and_cost) r
LEFT JOIN classes c USING (claim_id)
