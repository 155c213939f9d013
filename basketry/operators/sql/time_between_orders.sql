SELECT customer_id, order_id, product_id, order_date,
    lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id, product_id) AS previous_order_date,
    CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id, product_id) AS INTEGER) AS days_between_orders
FROM fact
