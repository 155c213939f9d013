, gaps AS (
    SELECT order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id, product_id) AS d FROM fact
)
SELECT count(*) AS n, avg(d) AS mean_days, quantile_cont(CAST(d AS DOUBLE), 0.5) AS median_days, stddev_samp(d) AS std_days
FROM gaps WHERE d > 7
