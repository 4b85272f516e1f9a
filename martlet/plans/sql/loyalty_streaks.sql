-- Capped streaks (level 3) of the latest month's buyers.
WITH days AS (
    SELECT customer_id, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
params AS (
    SELECT year(max(d)) * 12 + month(max(d)) - 1 AS m_target,
           greatest(1, least(3, (year(max(d)) * 12 + month(max(d))) - (year(min(d)) * 12 + month(min(d))) + 1)) AS lvl
    FROM days
),
active AS (
    SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS m FROM days WHERE d IS NOT NULL
),
buyers AS (
    SELECT DISTINCT a.customer_id FROM active a, params p WHERE a.m = p.m_target
),
gaps AS (
    SELECT b.customer_id, min(r.k) AS first_gap
    FROM buyers b, params p, range(0, 400) r(k)
    WHERE r.k < p.lvl AND b.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM active a WHERE a.customer_id = b.customer_id AND a.m = p.m_target - r.k)
    GROUP BY b.customer_id
),
streaks AS (
    SELECT b.customer_id, p.lvl,
           CASE WHEN b.customer_id IS NULL THEN 1 ELSE coalesce(g.first_gap, p.lvl) END AS streak
    FROM buyers b CROSS JOIN params p LEFT JOIN gaps g ON g.customer_id = b.customer_id
)
SELECT customer_id, CAST(streak AS INTEGER) AS loyal_months_nr,
       CAST(streak = lvl AS INTEGER) AS customer_loyalty, CAST(lvl AS INTEGER) AS effective_level
FROM streaks
