-- Loyalty flag changes (level 3) between the month before the latest month and the latest month.
WITH days AS (
    SELECT customer_id, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
bounds AS (
    SELECT year(max(d)) * 12 + month(max(d)) - 1 AS m_last, year(min(d)) * 12 + month(min(d)) - 1 AS m_first FROM days
),
targets AS (
    SELECT m_last - o AS m, greatest(1, least(3, m_last - o - m_first + 1)) AS lvl, o
    FROM bounds, (VALUES (0), (1)) v(o)
    WHERE m_last - o >= m_first
),
active AS (
    SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS m FROM days
    WHERE d IS NOT NULL AND customer_id IS NOT NULL
),
flags AS (
    SELECT t.o, a.customer_id,
           CAST((SELECT count(*) FROM active b
                 WHERE b.customer_id = a.customer_id AND b.m > t.m - t.lvl AND b.m <= t.m) = t.lvl AS INTEGER) AS flag
    FROM targets t JOIN active a ON a.m = t.m
),
both_months AS (
    SELECT customer_id,
           max(CASE WHEN o = 0 THEN flag ELSE 0 END) AS now_flag,
           max(CASE WHEN o = 1 THEN flag ELSE 0 END) AS before_flag
    FROM flags GROUP BY customer_id
)
SELECT customer_id, CASE WHEN before_flag = 0 AND now_flag = 1 THEN 'gained' ELSE 'lost' END AS change
FROM both_months WHERE now_flag <> before_flag
