-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
SELECT CASE WHEN lines = 1 THEN 'Single Item' ELSE 'Multiple Items' END AS purchase_type,
    count(*) AS orders, CAST(sign(sum(order_net)) * ((2 * abs(CAST((sum(order_net)) * 100 AS HUGEINT)) + (count(order_net))) // (2 * (count(order_net)))) AS DECIMAL(38, 0)) * 0.01 AS avg_order_value
FROM (SELECT order_id, count(*) AS lines, sum(net_amount) AS order_net FROM fact GROUP BY order_id)
GROUP BY 1
