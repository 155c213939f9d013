-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
, seg AS (
    SELECT customer_id,
        CASE WHEN (SELECT d FROM as_of) - max(order_date) <= 30 AND count(DISTINCT order_id) >= 5 THEN 'Champions'
             WHEN (SELECT d FROM as_of) - max(order_date) <= 60 AND count(DISTINCT order_id) >= 3 THEN 'Loyal'
             WHEN (SELECT d FROM as_of) - max(order_date) <= 90 THEN 'Active'
             WHEN (SELECT d FROM as_of) - max(order_date) <= 180 THEN 'At Risk'
             ELSE 'Lost' END AS segment
    FROM fact GROUP BY customer_id
)
SELECT s.segment, CAST(sign(sum(f.net_amount)) * ((2 * abs(CAST((sum(f.net_amount)) * 100 AS HUGEINT)) + (count(f.net_amount))) // (2 * (count(f.net_amount)))) AS DECIMAL(38, 0)) * 0.01 AS avg_order_value,
    count(DISTINCT s.customer_id) AS customers
FROM seg s JOIN fact f USING (customer_id) GROUP BY s.segment
