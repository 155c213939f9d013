SELECT order_date AS period, sum(net_amount) AS revenue, count(DISTINCT order_id) AS orders FROM fact GROUP BY order_date
