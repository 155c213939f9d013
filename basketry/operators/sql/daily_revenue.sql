SELECT order_date AS order_day, sum(total_amount) AS total_amount FROM fact GROUP BY order_date
