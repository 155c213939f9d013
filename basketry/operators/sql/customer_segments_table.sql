, per_customer AS (
    SELECT customer_id, count(DISTINCT order_id) AS frequency, sum(total_amount) AS monetary,
        CAST((SELECT d FROM as_of) - max(order_date) AS INTEGER) AS recency_days
    FROM fact GROUP BY customer_id
)
SELECT customer_id, frequency, monetary, recency_days,
    CASE WHEN monetary > 2000 AND frequency >= 10 THEN 'VIP' WHEN frequency >= 5 THEN 'Loyal'
         WHEN recency_days > 90 THEN 'Churn Risk' ELSE 'Regular' END AS segment
FROM per_customer
