SELECT DISTINCT order_date AS date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    monthname(order_date) AS month_name
FROM clean_orders WHERE order_date IS NOT NULL
