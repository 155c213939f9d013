-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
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
SELECT segment, count(*) AS customer_count, CAST(CAST(sign(sum(monetary)) * ((2 * abs(CAST((sum(monetary)) * 100 AS HUGEINT)) + (count(monetary))) // (2 * (count(monetary)))) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_monetary,
    CAST(CAST(sign(sum(frequency)) * ((2 * abs(CAST((sum(frequency)) * 100 AS HUGEINT)) + (count(frequency))) // (2 * (count(frequency)))) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_frequency,
    CAST(CAST(sign(sum(recency_days)) * ((2 * abs(CAST((sum(recency_days)) * 100 AS HUGEINT)) + (count(recency_days))) // (2 * (count(recency_days)))) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE) AS avg_recency,
    CASE segment WHEN 'Champions' THEN 1 WHEN 'Loyal' THEN 2 WHEN 'Active' THEN 3 WHEN 'At Risk' THEN 4 ELSE 5 END AS sort_order
FROM rfm_seg GROUP BY segment
