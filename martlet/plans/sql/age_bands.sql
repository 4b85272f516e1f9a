-- Typed age and age band per distinct customer.
SELECT DISTINCT customer_id, TRY_CAST(trim(age) AS DOUBLE) AS age,
       CASE WHEN TRY_CAST(trim(age) AS DOUBLE) < 23 THEN 'S'
            WHEN TRY_CAST(trim(age) AS DOUBLE) > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age
FROM customers
