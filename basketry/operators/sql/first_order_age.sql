, firsts AS (SELECT customer_id, min(order_date) AS first_order_date FROM fact GROUP BY customer_id)
SELECT customer_id, first_order_date,
    CAST(((year(a.d) - year(first_order_date)) * 12 + month(a.d) - month(first_order_date)
        - CASE WHEN day(a.d) < day(first_order_date) THEN 1 ELSE 0 END) % 12 AS INTEGER) AS months_since_first_order
FROM firsts, as_of a
