SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS orders, count(*) AS lines, sum(coalesce(net_amount, 0)) AS net,
    sum(total_amount) AS order_value, count(net_amount) AS net_lines
FROM fact GROUP BY customer_id
