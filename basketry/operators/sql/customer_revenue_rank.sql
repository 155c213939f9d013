, per_customer AS (
    SELECT customer_id, sum(total_amount) AS total_revenue, count(DISTINCT order_id) AS total_orders
    FROM fact GROUP BY customer_id
)
SELECT p.customer_id, n.full_name, p.total_revenue, p.total_orders,
    row_number() OVER (ORDER BY p.total_revenue DESC, p.customer_id) AS revenue_rank
FROM per_customer p LEFT JOIN customer_names n USING (customer_id)
