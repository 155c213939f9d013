-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
, daily AS (SELECT order_date, sum(total_amount) AS revenue FROM fact GROUP BY order_date),
changes AS (SELECT order_date, revenue, lag(revenue) OVER (ORDER BY order_date) AS prev FROM daily)
SELECT order_date AS date, revenue, CAST(sign(revenue - prev) * ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 10000 + CAST((prev) * 100 AS HUGEINT)) // (2 * CAST((prev) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS drop_percent
FROM changes WHERE prev > 0 AND (revenue - prev) * 100 < -20 * prev
