SELECT c.category, sum(f.total_amount) AS total_revenue
FROM fact f JOIN product_category c ON f.product_id = c.product_id GROUP BY c.category
