, days AS (
    SELECT order_date, sum(total_amount) AS t, lag(sum(total_amount)) OVER (ORDER BY order_date) AS p, lag(order_date) OVER (ORDER BY order_date) AS before
    FROM fact GROUP BY order_date
),
fell AS (SELECT order_date AS date, before, t - p AS whole FROM days WHERE (p > 0 AND 100 * (t - p) < -20 * p) OR (p < 0 AND 100 * (t - p) > -20 * p)),
parts AS (
    SELECT f.date, whole, order_date = f.date AS is_day, total_amount, unnest([
        {'d': 'city', 'v': city}, {'d': 'category', 'v': category}, {'d': 'payment_method', 'v': payment_method}, {'d': 'order_status', 'v': order_status}
    ]) AS x
    FROM fact JOIN fell f ON order_date IN (f.date, f.before) JOIN product_category USING (product_id)
)
SELECT date, x.d AS dimension, lower(trim(x.v)) AS value,
    coalesce(sum(total_amount) FILTER (NOT is_day), 0) AS previous_revenue, coalesce(sum(total_amount) FILTER (is_day), 0) AS revenue,
    coalesce(sum(total_amount) FILTER (is_day), 0) - coalesce(sum(total_amount) FILTER (NOT is_day), 0) AS change,
    round(100 * CAST(coalesce(sum(total_amount) FILTER (is_day), 0) - coalesce(sum(total_amount) FILTER (NOT is_day), 0) AS DOUBLE) / any_value(whole), 2) AS drop_share
FROM parts GROUP BY ALL
