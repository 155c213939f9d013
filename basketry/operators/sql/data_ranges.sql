SELECT min(order_date) AS min_date, max(order_date) AS max_date,
    coalesce(min(total_amount), 0) AS min_value, coalesce(max(total_amount), 10000) AS max_value
FROM fact
