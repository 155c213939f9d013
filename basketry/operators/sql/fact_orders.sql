-- The order-line fact derived from the raw extracts.  Ties on loaded_at go to the
-- smallest remaining columns in table order (nulls last, the default order).
WITH orders_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, customer_id, order_date, order_ts, city, state,
            payment_method, order_status, total_amount) AS rn FROM raw_orders
    ) WHERE rn = 1
),
customers_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, gender, first_name, last_name, full_name, age, city,
            signup_date) AS rn FROM raw_customers
    ) WHERE rn = 1
),
orders_home AS (
    SELECT o.* REPLACE (
        CASE WHEN o.city IS NULL AND o.customer_id IS NOT NULL THEN c.city ELSE o.city END AS city)
    FROM orders_first o LEFT JOIN customers_first c ON o.customer_id = c.customer_id
),
city_state_pairs AS (
    -- Every raw row counts, repeated and re-sent ones too.
    SELECT city, state, count(*) AS n FROM (
        SELECT coalesce(o.city, c.city) AS city, o.state FROM raw_orders o LEFT JOIN customers_first c ON o.customer_id = c.customer_id
    ) WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY city, state
),
state_of_city AS (
    SELECT city, state FROM (
        SELECT city, state, row_number() OVER (PARTITION BY city ORDER BY n DESC, state) AS rn FROM city_state_pairs
    ) WHERE rn = 1
),
city_of_state AS (
    SELECT state, city FROM (
        SELECT state, city, row_number() OVER (PARTITION BY state ORDER BY n DESC, city) AS rn FROM city_state_pairs
    ) WHERE rn = 1
),
orders_state AS (
    SELECT o.* REPLACE (
        CASE WHEN o.state IS NULL AND o.city IS NOT NULL THEN s.state ELSE o.state END AS state)
    FROM orders_home o LEFT JOIN state_of_city s ON o.city = s.city
),
orders_city AS (
    SELECT o.* REPLACE (
        CASE WHEN o.city IS NULL AND o.state IS NOT NULL THEN c.city ELSE o.city END AS city)
    FROM orders_state o LEFT JOIN city_of_state c ON o.state = c.state
),
clean_orders AS (
    SELECT order_id, customer_id, order_date,
        CASE WHEN city IS NULL AND state IS NULL THEN 'unknown' ELSE city END AS city,
        CASE WHEN city IS NULL AND state IS NULL THEN 'unknown' ELSE state END AS state,
        coalesce(payment_method, 'Other') AS payment_method,
        coalesce(order_status, 'Nonupdated') AS order_status,
        total_amount
    FROM orders_city
),
lines_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY loaded_at, order_item_id, quantity, unit_price,
            discount, net_amount) AS rn
        FROM raw_order_items
    ) WHERE rn = 1
),
lines_parsed AS (
    SELECT order_item_id, order_id, product_id, quantity,
        CAST(round(TRY_CAST(trim(replace(replace(unit_price, ',', ''), '%', '')) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS u,
        CAST(round(TRY_CAST(trim(replace(replace(discount, ',', ''), '%', '')) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS d,
        CAST(round(TRY_CAST(trim(replace(replace(net_amount, ',', ''), '%', '')) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS n
    FROM lines_first
),
clean_lines AS (
    SELECT order_item_id, order_id, product_id, quantity,
        coalesce(u, 0) AS unit_price,
        coalesce(d, CAST(round(abs(n - u * quantity), 2) AS DECIMAL(10, 2)), 0) AS discount,
        coalesce(n, 0) AS net_amount
    FROM lines_parsed
),
products_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at, brand, category, sub_category, mrp) AS rn FROM raw_products
    ) WHERE rn = 1
),
product_category AS (
    SELECT p.product_id, coalesce(m.category, 'Other') AS category
    FROM products_first p LEFT JOIN category_map m ON p.sub_category = m.sub_category
),
fact AS (
    SELECT l.order_id, o.customer_id, l.product_id, o.order_date, o.city, o.state, o.payment_method,
        o.order_status, l.quantity, l.unit_price, l.discount, l.net_amount, o.total_amount
    FROM clean_lines l
    JOIN clean_orders o ON l.order_id = o.order_id
    WHERE l.product_id IN (SELECT product_id FROM products_first)
      AND o.customer_id IN (SELECT customer_id FROM customers_first)
      AND o.order_date IS NOT NULL AND o.city IS NOT NULL AND o.state IS NOT NULL
),
customer_names AS (
    SELECT customer_id,
        CASE WHEN first_name IS NULL AND last_name IS NULL THEN 'Unknown'
             ELSE coalesce(full_name, nullif(trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')), ''), 'Unknown')
        END AS full_name
    FROM customers_first
),
as_of AS (SELECT max(order_date) AS d FROM fact)
