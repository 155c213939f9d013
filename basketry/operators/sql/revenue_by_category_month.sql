SELECT c.category, strftime(f.order_date, '%Y-%m') AS year_month, sum(f.net_amount) AS net_revenue,
    sum(f.total_amount) AS order_value, count(DISTINCT f.order_id) AS orders
FROM fact f JOIN product_category c ON f.product_id = c.product_id
GROUP BY 1, 2
