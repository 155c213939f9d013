, rfm AS (
    SELECT f.customer_id, n.full_name, CAST((SELECT d FROM as_of) - max(f.order_date) AS INTEGER) AS recency_days,
        count(DISTINCT f.order_id) AS frequency, sum(f.net_amount) AS monetary
    FROM fact f LEFT JOIN customer_names n USING (customer_id)
    GROUP BY f.customer_id, n.full_name HAVING sum(f.net_amount) > 0
),
rfm_seg AS (
    SELECT *, CASE WHEN recency_days <= 30 AND frequency >= 5 THEN 'Champions'
         WHEN recency_days <= 60 AND frequency >= 3 THEN 'Loyal'
         WHEN recency_days <= 90 THEN 'Active'
         WHEN recency_days <= 180 THEN 'At Risk'
         ELSE 'Lost' END AS segment
    FROM rfm
)
SELECT customer_id, coalesce(full_name, 'Customer ' || customer_id) AS name, monetary, recency_days
FROM rfm_seg
WHERE segment = 'At Risk' AND monetary > (SELECT quantile_cont(CAST(monetary AS DOUBLE), 0.9) FROM rfm_seg)
