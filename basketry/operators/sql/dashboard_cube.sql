SELECT strftime(order_date, '%Y-%m') AS order_month, lower(trim(city)) AS city, category, sum(net_amount) AS total_revenue,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    -- Half a cent rounds up, in whole numbers.
    (CAST(200 * sum(net_amount) AS HUGEINT) + count(DISTINCT order_id)) // (2 * count(DISTINCT order_id)) / 100 AS avg_order_value
FROM fact JOIN product_category USING (product_id)
GROUP BY CUBE (strftime(order_date, '%Y-%m'), lower(trim(city)), category)
