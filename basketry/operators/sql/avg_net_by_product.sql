-- Whole cents round half up exactly.
SELECT product_id,
    CAST(sign(sum(net_amount)) * ((2 * abs(CAST(sum(net_amount) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(38, 0)) * 0.01 AS avg_net_amount
FROM clean_lines GROUP BY product_id
