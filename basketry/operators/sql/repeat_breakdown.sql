-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
, per_customer AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM fact GROUP BY customer_id),
typed AS (
    SELECT CASE WHEN orders = 1 THEN 'One-Time' WHEN orders BETWEEN 2 AND 3 THEN 'Repeat' ELSE 'Loyal' END AS customer_type
    FROM per_customer
)
SELECT customer_type, count(*) AS customer_count,
    CAST(sign(count(*)) * ((2 * abs(CAST((count(*)) * 100 AS HUGEINT)) * 10000 + CAST(((SELECT count(*) FROM typed)) * 100 AS HUGEINT)) // (2 * CAST(((SELECT count(*) FROM typed)) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS percentage
FROM typed GROUP BY customer_type
