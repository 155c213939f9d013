SELECT order_status, count(*) AS total_orders FROM fact GROUP BY order_status
