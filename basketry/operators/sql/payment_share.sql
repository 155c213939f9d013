-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT payment_method, sum(total_amount) AS total_revenue, count(DISTINCT order_id) AS total_orders,
    CAST(sign(sum(total_amount)) * ((2 * abs(CAST((sum(total_amount)) * 100 AS HUGEINT)) * 10000 + CAST(((SELECT sum(total_amount) FROM fact)) * 100 AS HUGEINT)) // (2 * CAST(((SELECT sum(total_amount) FROM fact)) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS revenue_percentage
FROM fact GROUP BY payment_method
