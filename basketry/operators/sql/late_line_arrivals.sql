-- standalone
-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
WITH order_time AS (SELECT order_id, min(order_ts) AS ts FROM raw_orders GROUP BY order_id),
lines AS (
    SELECT CAST(timezone('UTC', l.loaded_at) AS DATE) AS load_day,
        (epoch(l.loaded_at) - epoch(o.ts)) / 3600.0 AS delay
    FROM raw_order_items l LEFT JOIN order_time o ON l.order_id = o.order_id
),
per_day AS (
    SELECT load_day, count(*) AS lines, count(*) FILTER (WHERE delay > 36) AS late_lines, max(delay) AS max_delay_hours
    FROM lines GROUP BY load_day
)
SELECT load_day, lines, late_lines,
    CAST(sign(late_lines) * ((2 * abs(CAST((late_lines) * 100 AS HUGEINT)) * 10000 + CAST((lines) * 100 AS HUGEINT))
        // (2 * CAST((lines) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS late_share,
    max_delay_hours
FROM per_day
