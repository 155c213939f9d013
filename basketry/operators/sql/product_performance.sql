-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT f.product_id, p.brand, c.category, count(DISTINCT f.order_id) AS total_orders,
    sum(f.quantity) AS units_sold, sum(f.net_amount) AS total_revenue,
    CAST(sign(sum(f.net_amount)) * ((2 * abs(CAST((sum(f.net_amount)) * 100 AS HUGEINT)) + (count(f.net_amount))) // (2 * (count(f.net_amount)))) AS DECIMAL(38, 0)) * 0.01 AS avg_order_value
FROM fact f
JOIN product_category c ON f.product_id = c.product_id
JOIN (SELECT product_id, coalesce(brand, 'other') AS brand FROM products_first) p ON f.product_id = p.product_id
GROUP BY f.product_id, p.brand, c.category
