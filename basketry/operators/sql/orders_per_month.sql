-- standalone
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS orders
FROM raw_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
