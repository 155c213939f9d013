-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT CASE WHEN total_amount < 500 THEN 'Low (<500)'
            WHEN total_amount BETWEEN 500 AND 2000 THEN 'Medium (500-2000)'
            ELSE 'High (>2000)' END AS order_value_bucket,
    count(*) AS order_count,
    CAST(sign(sum(total_amount)) * ((2 * abs(CAST((sum(total_amount)) * 100 AS HUGEINT)) + (count(total_amount))) // (2 * (count(total_amount)))) AS DECIMAL(38, 0)) * 0.01 AS average_order_value,
    CAST(sign(count(*)) * ((2 * abs(CAST((count(*)) * 100 AS HUGEINT)) * 10000 + CAST(((SELECT count(*) FROM fact)) * 100 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM fact)) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS percentage
FROM fact GROUP BY 1
