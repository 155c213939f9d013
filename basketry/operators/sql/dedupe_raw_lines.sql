-- standalone
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount, net_amount, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY loaded_at, order_item_id, quantity, unit_price, discount, net_amount) AS rn
    FROM raw_order_items
) WHERE rn = 1
