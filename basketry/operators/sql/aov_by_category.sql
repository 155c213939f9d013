-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT c.category, CAST(sign(sum(f.net_amount)) * ((2 * abs(CAST((sum(f.net_amount)) * 100 AS HUGEINT)) + (count(*))) // (2 * (count(*)))) AS DECIMAL(38, 0)) * 0.01 AS avg_order_value,
    count(*) AS line_count
FROM fact f JOIN product_category c ON f.product_id = c.product_id
WHERE f.net_amount > 0 GROUP BY c.category
