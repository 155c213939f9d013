SELECT i.order_id, i.product_id,
    CASE WHEN i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM products_first) THEN 'unknown product'
         WHEN i.order_id NOT IN (SELECT order_id FROM orders_first) THEN 'unknown order'
         WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM customers_first) THEN 'unknown customer'
         ELSE 'incomplete order' END AS reason,
    i.n AS raw_lines, i.first_loaded_at, l.net_amount
FROM (SELECT order_id, product_id, count(*) AS n, min(loaded_at) AS first_loaded_at FROM raw_order_items GROUP BY ALL) i
JOIN clean_lines l ON l.order_id = i.order_id AND l.product_id IS NOT DISTINCT FROM i.product_id
LEFT JOIN orders_first o ON o.order_id = i.order_id
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.order_id = i.order_id AND f.product_id = i.product_id)
