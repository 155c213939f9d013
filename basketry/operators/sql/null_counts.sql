-- standalone
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'gender' AS column_name, count(*) - count(gender) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'first_name' AS column_name, count(*) - count(first_name) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'last_name' AS column_name, count(*) - count(last_name) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'full_name' AS column_name, count(*) - count(full_name) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'age' AS column_name, count(*) - count(age) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'city' AS column_name, count(*) - count(city) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'signup_date' AS column_name, count(*) - count(signup_date) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'loaded_at' AS column_name, count(*) - count(loaded_at) AS missing FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS missing FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'brand' AS column_name, count(*) - count(brand) AS missing FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'category' AS column_name, count(*) - count(category) AS missing FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'sub_category' AS column_name, count(*) - count(sub_category) AS missing FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'mrp' AS column_name, count(*) - count(mrp) AS missing FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'loaded_at' AS column_name, count(*) - count(loaded_at) AS missing FROM raw_products
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, count(*) - count(order_date) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_ts' AS column_name, count(*) - count(order_ts) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'city' AS column_name, count(*) - count(city) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'state' AS column_name, count(*) - count(state) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'payment_method' AS column_name, count(*) - count(payment_method) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, count(*) - count(order_status) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'total_amount' AS column_name, count(*) - count(total_amount) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'loaded_at' AS column_name, count(*) - count(loaded_at) AS missing FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, count(*) - count(order_item_id) AS missing FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS missing FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS missing FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'quantity' AS column_name, count(*) - count(quantity) AS missing FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'unit_price' AS column_name, count(*) - count(unit_price) AS missing FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'discount' AS column_name, count(*) - count(discount) AS missing FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'net_amount' AS column_name, count(*) - count(net_amount) AS missing FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'loaded_at' AS column_name, count(*) - count(loaded_at) AS missing FROM raw_order_items
