-- Defects of the raw feed per purchase month (null month for unreadable days). A row is late
-- when its day is earlier than the day of some row with a smaller row_num.
WITH raw AS (
    SELECT *, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM purchases
),
firsts AS (
    SELECT row_num, any_value(d) AS d FROM raw GROUP BY row_num
),
earlier AS (
    SELECT row_num, max(d) OVER (ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM firsts
),
copies AS (
    SELECT row_num, count(*) AS n FROM raw GROUP BY row_num
)
SELECT date_trunc('month', r.d)::DATE AS month,
       count(*) AS "rows",
       CAST(sum(CASE WHEN c.n > 1 THEN 1 ELSE 0 END) - count(DISTINCT CASE WHEN c.n > 1 THEN r.row_num END) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE r.customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE r.article_id IS NULL) AS null_article,
       count(*) FILTER (WHERE r.price IS NULL) AS null_price,
       count(*) FILTER (WHERE r.norm IS NULL OR NOT json_valid(r.norm) OR NOT starts_with(ltrim(r.norm), '{')) AS unknown_rate,
       count(*) FILTER (WHERE r.d < e.prev_max) AS late
FROM raw r JOIN earlier e ON e.row_num = r.row_num JOIN copies c ON c.row_num = r.row_num
GROUP BY ALL
