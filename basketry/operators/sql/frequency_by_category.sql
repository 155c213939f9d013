-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT c.category, count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
    CAST(CAST(sign(count(DISTINCT f.order_id)) * ((2 * abs(CAST((count(DISTINCT f.order_id)) * 100 AS HUGEINT)) + (count(DISTINCT f.customer_id))) // (2 * (count(DISTINCT f.customer_id)))) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS purchase_frequency,
    CAST(CAST(sign(sum(f.net_amount)) * ((2 * abs(CAST((sum(f.net_amount)) * 100 AS HUGEINT)) + (count(DISTINCT f.order_id))) // (2 * (count(DISTINCT f.order_id)))) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_order_value
FROM fact f JOIN product_category c ON f.product_id = c.product_id GROUP BY c.category
