-- Each member's latest-year cost labelled by the tenant's quantile thresholds.
SELECT c.eg_nid, c.person_id, c.cost,
       CASE WHEN c.cost < q.q60 THEN '>60%' WHEN c.cost < q.q80 THEN '21%-60%'
            WHEN c.cost < q.q95 THEN '6%-20%' WHEN c.cost < q.q99 THEN '2%-5%' ELSE '1%' END AS cost_id
FROM member_cost c JOIN cost_quantiles q USING (eg_nid)
