-- Months touched by late rows (a readable day earlier than the day of some smaller row_num),
-- each with the row count of its full currency mart (one row per buyer, null buyer included).
WITH raw AS (
    SELECT DISTINCT row_num, customer_id, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
flagged AS (
    SELECT *, d < max(d) OVER (ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late FROM raw
),
touched AS (
    SELECT DISTINCT date_trunc('month', d)::DATE AS month FROM flagged WHERE late AND d IS NOT NULL
)
SELECT t.month, count(DISTINCT coalesce(r.customer_id, '<no customer>')) AS "rows"
FROM touched t JOIN raw r ON date_trunc('month', r.d) = t.month
GROUP BY t.month
