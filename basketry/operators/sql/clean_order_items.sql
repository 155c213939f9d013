SELECT order_item_id, order_id, product_id, quantity, unit_price, discount, net_amount FROM clean_lines
