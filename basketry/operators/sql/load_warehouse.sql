SELECT order_id, customer_id, product_id, order_date, city, state, payment_method, order_status,
    quantity, unit_price, discount, net_amount, total_amount
FROM fact
