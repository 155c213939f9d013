, rfm AS (
    SELECT customer_id, CAST((SELECT d FROM as_of) - max(order_date) AS INTEGER) AS recency_days,
        count(DISTINCT order_id) AS frequency, sum(net_amount) AS monetary
    FROM fact GROUP BY customer_id HAVING sum(net_amount) > 0
)
SELECT r.customer_id, n.full_name, r.recency_days, r.frequency, r.monetary,
    CASE WHEN recency_days <= 30 AND frequency >= 5 THEN 'Champions'
         WHEN recency_days <= 60 AND frequency >= 3 THEN 'Loyal'
         WHEN recency_days <= 90 THEN 'Active'
         WHEN recency_days <= 180 THEN 'At Risk'
         ELSE 'Lost' END AS segment
FROM rfm r LEFT JOIN customer_names n USING (customer_id)
