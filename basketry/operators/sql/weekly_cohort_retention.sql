, first_orders AS (SELECT customer_id, min(order_date) AS f FROM fact GROUP BY customer_id),
active AS (
    SELECT CAST(date_trunc('week', f) AS DATE) AS cohort_week,
        CAST((year(order_date) - year(f)) * 12 + month(order_date) - month(f) - (day(order_date) < day(f))::INT AS INT) AS month_number,
        count(DISTINCT customer_id) AS customers
    FROM fact JOIN first_orders USING (customer_id) GROUP BY ALL
)
SELECT cohort_week, month_number, a.customers,
    round(CAST(100 * a.customers AS DECIMAL(20, 6)) / (SELECT customers FROM active z WHERE z.cohort_week = a.cohort_week AND z.month_number = 0), 2) AS retention_rate
FROM active a
