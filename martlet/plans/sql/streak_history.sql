-- Uncapped run of consecutive buying months for every (customer, month) with a purchase.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', try_strptime(t_dat, '%Y-%m-%d'))::DATE AS month
    FROM purchases
    WHERE customer_id IS NOT NULL AND try_strptime(t_dat, '%Y-%m-%d') IS NOT NULL
),
numbered AS (
    SELECT *, year(month) * 12 + month(month) AS m FROM active
),
islands AS (
    SELECT *, m - row_number() OVER (PARTITION BY customer_id ORDER BY m) AS island FROM numbered
)
SELECT customer_id, month,
       CAST(row_number() OVER (PARTITION BY customer_id, island ORDER BY m) AS INTEGER) AS streak
FROM islands
