-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT order_date, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS active_customers,
    sum(net_amount) AS total_revenue,
    CAST(sign(sum(net_amount)) * ((2 * abs(CAST((sum(net_amount)) * 100 AS HUGEINT)) + (count(DISTINCT order_id))) // (2 * (count(DISTINCT order_id)))) AS DECIMAL(38, 0)) * 0.01 AS average_order_value
FROM fact GROUP BY order_date
