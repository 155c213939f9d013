, single AS (SELECT product_id, count(DISTINCT order_id) AS n FROM fact GROUP BY product_id),
together AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders_together
    FROM fact a JOIN fact b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, orders_together / a.n AS confidence_a, orders_together / b.n AS confidence_b,
    orders_together * (SELECT count(DISTINCT order_id) FROM fact) / (a.n * b.n) AS lift
FROM together JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
