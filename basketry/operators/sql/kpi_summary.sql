-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT coalesce(sum(net_amount), 0) AS total_revenue, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    coalesce(CAST(sign(coalesce(sum(net_amount), 0)) * ((2 * abs(CAST((coalesce(sum(net_amount), 0)) * 100 AS HUGEINT)) + (nullif(count(DISTINCT order_id), 0))) // (2 * (nullif(count(DISTINCT order_id), 0)))) AS DECIMAL(38, 0)) * 0.01, 0) AS avg_order_value
FROM fact
