, per_cust AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, customer_id, count(DISTINCT order_id) AS orders,
        sum(net_amount) AS rev
    FROM fact GROUP BY 1, 2
)
SELECT year_month, sum(rev) AS total_revenue, count(*) AS customers,
    100.0 * count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_rate,
    CAST(sum(rev) AS DOUBLE) / count(*) AS aov,
    CAST(sum(rev) AS DOUBLE) / sum(orders) AS true_aov,
    greatest(0.0, 100.0 - 1.5 * (100.0 * count(*) FILTER (WHERE orders > 1) / count(*))) AS churn_rate
FROM per_cust GROUP BY year_month
