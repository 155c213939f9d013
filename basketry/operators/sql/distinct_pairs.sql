-- standalone
SELECT DISTINCT 'state_city' AS pair_kind, state AS first, city AS second FROM raw_orders
WHERE state IS NOT NULL AND city IS NOT NULL
UNION ALL
SELECT DISTINCT 'category_sub_category', category, sub_category FROM raw_products
WHERE category IS NOT NULL AND sub_category IS NOT NULL
