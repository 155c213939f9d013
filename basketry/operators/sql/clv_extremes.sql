, totals AS (
    SELECT customer_id, round(sum(coalesce(net_amount, 0)), 2) AS total_net_amount FROM fact GROUP BY customer_id
)
SELECT * FROM (
    SELECT t.customer_id, n.full_name, t.total_net_amount, 'Highest' AS category
    FROM totals t LEFT JOIN customer_names n USING (customer_id)
    ORDER BY t.total_net_amount DESC, t.customer_id LIMIT 5)
UNION ALL
SELECT * FROM (
    SELECT t.customer_id, n.full_name, t.total_net_amount, 'Lowest' AS category
    FROM totals t LEFT JOIN customer_names n USING (customer_id)
    ORDER BY t.total_net_amount ASC, t.customer_id LIMIT 5)
