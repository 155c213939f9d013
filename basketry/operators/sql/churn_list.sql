, per_customer AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS total_orders FROM fact GROUP BY customer_id)
SELECT p.customer_id, n.full_name, p.last_order_date,
    CAST((SELECT d FROM as_of) - p.last_order_date AS INTEGER) AS days_since_last_order, p.total_orders,
    CASE WHEN (SELECT d FROM as_of) - p.last_order_date > 90 THEN 'Churned'
         WHEN (SELECT d FROM as_of) - p.last_order_date > 60 THEN 'At Risk'
         ELSE 'Engaged' END AS churn_status
FROM per_customer p LEFT JOIN customer_names n USING (customer_id)
WHERE (SELECT d FROM as_of) - p.last_order_date > 30
