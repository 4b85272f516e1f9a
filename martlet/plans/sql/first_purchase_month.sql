-- Earliest readable purchase day and its month.
SELECT min(try_strptime(t_dat, '%Y-%m-%d'))::DATE AS min_date,
       date_trunc('month', min(try_strptime(t_dat, '%Y-%m-%d')))::DATE AS first_month
FROM purchases
