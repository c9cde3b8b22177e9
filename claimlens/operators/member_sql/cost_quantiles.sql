-- Linearly interpolated member-cost quantiles per tenant (h = (n - 1) p).
SELECT eg_nid,
       quantile_cont(CAST(cost AS DOUBLE), 0.6) AS q60,
       quantile_cont(CAST(cost AS DOUBLE), 0.8) AS q80,
       quantile_cont(CAST(cost AS DOUBLE), 0.95) AS q95,
       quantile_cont(CAST(cost AS DOUBLE), 0.98) AS q98,
       quantile_cont(CAST(cost AS DOUBLE), 0.99) AS q99
FROM member_cost GROUP BY eg_nid
