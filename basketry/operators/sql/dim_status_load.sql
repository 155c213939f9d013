SELECT row_number() OVER (ORDER BY order_status) AS status_id, order_status FROM (SELECT DISTINCT order_status FROM clean_orders)
