-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT order_status, count(*) AS order_count,
    CAST(sign(count(*)) * ((2 * abs(CAST((count(*)) * 100 AS HUGEINT)) * 10000 + CAST(((SELECT count(*) FROM fact)) * 100 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM fact)) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS status_percentage
FROM fact GROUP BY order_status
