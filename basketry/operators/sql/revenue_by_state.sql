SELECT state, sum(total_amount) AS total_revenue FROM fact GROUP BY state
