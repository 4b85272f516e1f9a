-- With an empty store: month ends of the two months before the latest month, when not before
-- the data's first month.
WITH days AS (
    SELECT try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
bounds AS (
    SELECT date_trunc('month', max(d))::DATE AS target, date_trunc('month', min(d))::DATE AS first_month FROM days
)
SELECT last_day(target - to_months(k))::DATE AS prev_date
FROM bounds, (VALUES (1), (2)) v(k)
WHERE date_trunc('month', target - to_months(k)) >= first_month
