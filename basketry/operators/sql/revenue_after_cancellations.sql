, now AS (
    -- The last known status; one moment's rows count with the smallest.
    SELECT order_id, lower(trim(coalesce(arg_max(s, loaded_at), 'Nonupdated'))) AS s
    FROM (SELECT order_id, loaded_at, min(order_status) AS s FROM raw_orders GROUP BY ALL) GROUP BY order_id
)
SELECT strftime(order_date, '%Y-%m') AS order_month, lower(trim(payment_method)) AS payment_method, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (s IN ('cancelled', 'returned')) AS lost_orders, sum(net_amount) AS booked_revenue,
    coalesce(sum(net_amount) FILTER (s IN ('cancelled', 'returned')), 0) AS lost_revenue,
    coalesce(sum(net_amount) FILTER (s = 'delivered'), 0) AS kept_revenue,
    coalesce(sum(net_amount) FILTER (s NOT IN ('cancelled', 'returned', 'delivered')), 0) AS open_revenue
FROM fact JOIN now USING (order_id) GROUP BY ALL
