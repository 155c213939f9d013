-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
, spans AS (SELECT customer_id, max(order_date) - min(order_date) AS span FROM fact GROUP BY customer_id)
SELECT count(*) AS total_customers, count(*) FILTER (WHERE span > 30) AS customers_over_30d,
    CAST(sign(count(*) FILTER (WHERE span > 30)) * ((2 * abs(CAST((count(*) FILTER (WHERE span > 30)) * 100 AS HUGEINT)) * 10000 + CAST((nullif(count(*), 0)) * 100 AS HUGEINT)) // (2 * CAST((nullif(count(*), 0)) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS customers_with_long_gaps_pct
FROM spans
