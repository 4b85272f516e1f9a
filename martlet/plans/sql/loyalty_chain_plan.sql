-- With an empty store, every month of the level-3 chain ending at the latest month is built.
WITH days AS (
    SELECT try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
bounds AS (
    SELECT last_day(max(d))::DATE AS target_day, date_trunc('month', max(d))::DATE AS target,
           greatest(1, least(3, (year(max(d)) * 12 + month(max(d))) - (year(min(d)) * 12 + month(min(d))) + 1)) AS lvl
    FROM days
)
SELECT CASE WHEN k = lvl THEN target_day ELSE last_day(target - to_months(lvl - k))::DATE END AS part_date,
       CAST(k AS INTEGER) AS level, true AS build
FROM bounds, range(1, 400) r(k)
WHERE k <= lvl
