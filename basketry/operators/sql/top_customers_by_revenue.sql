, rev AS (SELECT customer_id, sum(net_amount) AS revenue FROM fact GROUP BY customer_id)
SELECT r.customer_id, coalesce(n.full_name, 'Customer ' || r.customer_id) AS name, r.revenue
FROM rev r LEFT JOIN customer_names n USING (customer_id)
ORDER BY r.revenue DESC, r.customer_id LIMIT 10
