-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
, rev AS (SELECT customer_id, sum(total_amount) AS revenue FROM fact GROUP BY customer_id HAVING sum(total_amount) > 0),
running AS (
    SELECT row_number() OVER (ORDER BY revenue DESC, customer_id) AS k,
        sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(revenue) OVER () AS total
    FROM rev
),
cum AS (SELECT k, CAST(sign(cum) * ((2 * abs(CAST((cum) * 100 AS HUGEINT)) * 10000 + CAST((total) * 100 AS HUGEINT)) // (2 * CAST((total) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS cumulative_pct FROM running),
cut AS (SELECT min(k) FILTER (WHERE cumulative_pct >= 80) AS customers_needed, count(*) AS total_customers FROM cum)
SELECT customers_needed, total_customers,
    CAST(sign(customers_needed) * ((2 * abs(CAST((customers_needed) * 100 AS HUGEINT)) * 10000 + CAST((nullif(total_customers, 0)) * 100 AS HUGEINT)) // (2 * CAST((nullif(total_customers, 0)) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS customer_share_pct
FROM cut
