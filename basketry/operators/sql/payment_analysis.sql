-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT payment_method, count(DISTINCT order_id) AS total_orders, sum(total_amount) AS revenue,
    CAST(sign(sum(total_amount)) * ((2 * abs(CAST((sum(total_amount)) * 100 AS HUGEINT)) + (count(total_amount))) // (2 * (count(total_amount)))) AS DECIMAL(38, 0)) * 0.01 AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM fact GROUP BY payment_method
