-- Buyers of the latest month stepped from the previous month's chain state (level 3 chain, so
-- the previous month is stored at level 2): a buyer found there keeps its loyalty and adds one
-- to its streak, others get 0 and 1.
WITH days AS (
    SELECT customer_id, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
bounds AS (
    SELECT year(max(d)) * 12 + month(max(d)) - 1 AS m_target, year(min(d)) * 12 + month(min(d)) - 1 AS m_first FROM days
),
params AS (
    SELECT m_target, greatest(1, least(3, m_target - m_first + 1)) - 1 AS prev_lvl FROM bounds
),
active AS (
    SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS m FROM days WHERE d IS NOT NULL
),
buyers AS (
    SELECT DISTINCT a.customer_id FROM active a, params p WHERE a.m = p.m_target
),
prev_buyers AS (
    SELECT DISTINCT a.customer_id FROM active a, params p WHERE a.m = p.m_target - 1 AND a.customer_id IS NOT NULL AND p.prev_lvl >= 1
),
prev_gaps AS (
    SELECT b.customer_id, min(r.k) AS first_gap
    FROM prev_buyers b, params p, range(0, 400) r(k)
    WHERE r.k < p.prev_lvl
      AND NOT EXISTS (SELECT 1 FROM active a WHERE a.customer_id = b.customer_id AND a.m = p.m_target - 1 - r.k)
    GROUP BY b.customer_id
),
prev_state AS (
    SELECT b.customer_id, coalesce(g.first_gap, p.prev_lvl) AS nr,
           CAST(coalesce(g.first_gap, p.prev_lvl) = p.prev_lvl AS INTEGER) AS loyal
    FROM prev_buyers b CROSS JOIN params p LEFT JOIN prev_gaps g ON g.customer_id = b.customer_id
)
SELECT b.customer_id,
       CAST(CASE WHEN (SELECT prev_lvl FROM params) = 0 THEN 1 ELSE coalesce(s.loyal, 0) END AS INTEGER) AS customer_loyalty,
       CAST(CASE WHEN (SELECT prev_lvl FROM params) = 0 THEN 1 ELSE coalesce(s.nr + 1, 1) END AS INTEGER) AS loyal_months_nr
FROM buyers b LEFT JOIN prev_state s ON s.customer_id = b.customer_id
