SELECT city, sum(total_amount) AS total_revenue FROM fact GROUP BY city
