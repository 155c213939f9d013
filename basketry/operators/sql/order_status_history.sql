-- standalone
WITH moments AS (SELECT order_id, loaded_at, min(order_status) AS s FROM raw_orders GROUP BY ALL),
statuses AS (
    SELECT order_id, loaded_at, coalesce(s, (SELECT arg_max(e.s, e.loaded_at) FROM moments e
        WHERE e.order_id = m.order_id AND e.loaded_at <= m.loaded_at AND e.s IS NOT NULL), 'Nonupdated') AS order_status
    FROM moments m
),
changes AS (
    SELECT * FROM statuses QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT order_id, order_status, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
