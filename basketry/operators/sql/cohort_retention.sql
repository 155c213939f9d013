-- Rounded ratios use whole cents, so half-up rounding is exact (no floating point).
, firsts AS (SELECT customer_id, min(order_date) AS first_date FROM fact GROUP BY customer_id),
active AS (
    SELECT strftime(fi.first_date, '%Y-%m') AS cohort_month,
        CAST(((year(f.order_date) - year(fi.first_date)) * 12 + month(f.order_date) - month(fi.first_date)
            - CASE WHEN day(f.order_date) < day(fi.first_date) THEN 1 ELSE 0 END) % 12 AS INTEGER) AS month_number,
        f.customer_id
    FROM fact f JOIN firsts fi USING (customer_id)
),
counts AS (SELECT cohort_month, month_number, count(DISTINCT customer_id) AS customers FROM active GROUP BY 1, 2)
SELECT c.cohort_month, c.month_number, c.customers,
    CAST(sign(c.customers) * ((2 * abs(CAST((c.customers) * 100 AS HUGEINT)) * 10000 + CAST((b.customers) * 100 AS HUGEINT)) // (2 * CAST((b.customers) * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS retention_rate
FROM counts c LEFT JOIN (SELECT cohort_month, customers FROM counts WHERE month_number = 0) b USING (cohort_month)
