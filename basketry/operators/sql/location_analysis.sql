SELECT city, state, count(DISTINCT order_id) AS total_orders, sum(net_amount) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers
FROM fact GROUP BY city, state
