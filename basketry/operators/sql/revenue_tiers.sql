, rev AS (SELECT customer_id, sum(net_amount) AS revenue FROM fact GROUP BY customer_id),
q AS (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS q2, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3 FROM rev)
SELECT customer_id, revenue,
    CASE WHEN revenue <= q1 THEN 'Bronze' WHEN revenue <= q2 THEN 'Silver' WHEN revenue <= q3 THEN 'Gold' ELSE 'Platinum' END AS tier
FROM rev, q
