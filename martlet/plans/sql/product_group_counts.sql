-- Rows per customer and product group (null group included) in the latest month.
WITH days AS (
    SELECT *, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
target AS (SELECT date_trunc('month', max(d))::DATE AS first_day FROM days),
rows AS (
    SELECT DISTINCT row_num, customer_id,
           CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END AS article_id
    FROM days, target WHERE d >= first_day AND d < first_day + INTERVAL 1 MONTH
)
SELECT r.customer_id, a.product_group_name, count(*) AS product_count
FROM rows r LEFT JOIN articles a ON a.article_id = r.article_id
GROUP BY ALL
