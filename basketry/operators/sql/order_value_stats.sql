SELECT max(total_amount) AS max_order_value, min(total_amount) AS min_order_value,
    round(avg(total_amount), 2) AS avg_order_value,
    quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS median_order_value
FROM fact WHERE total_amount IS NOT NULL
