SELECT strftime(order_date, '%Y-%m') AS year_month, sum(total_amount) AS total_amount FROM fact GROUP BY 1
