SELECT order_id, product_id, order_date, net_amount, total_amount, full_name
FROM fact LEFT JOIN customer_names USING (customer_id) WHERE customer_id = (SELECT min(customer_id) FROM fact)
