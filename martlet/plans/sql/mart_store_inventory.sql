-- After storing the EUR currency marts of every month: one row per month with its mart's row
-- count (one row per buyer, the null buyer included).
SELECT strftime(date_trunc('month', try_strptime(t_dat, '%Y-%m-%d')), '%Y-%m') AS mart_month,
       'EUR' AS mart_currency,
       count(DISTINCT coalesce(customer_id, '<no customer>')) AS "rows"
FROM purchases
WHERE try_strptime(t_dat, '%Y-%m-%d') IS NOT NULL
GROUP BY 1
