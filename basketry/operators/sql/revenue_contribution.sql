-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
, rev AS (SELECT customer_id, sum(total_amount) AS revenue FROM fact GROUP BY customer_id HAVING sum(total_amount) > 0),
cum AS (
    SELECT customer_id, revenue,
        sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
        sum(revenue) OVER () AS total_revenue
    FROM rev
)
SELECT customer_id, revenue, cumulative_revenue, total_revenue,
    CAST(sign(cumulative_revenue) * ((2 * abs(CAST((cumulative_revenue) * 100 AS HUGEINT)) * 10000 + CAST((total_revenue) * 100 AS HUGEINT)) // (2 * CAST((total_revenue) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS cumulative_pct
FROM cum
