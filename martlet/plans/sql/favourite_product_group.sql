-- Favourite product group and distinct group count per buyer of the latest month.
WITH days AS (
    SELECT *, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
target AS (SELECT date_trunc('month', max(d))::DATE AS first_day FROM days),
rows AS (
    SELECT DISTINCT row_num, customer_id,
           CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END AS article_id
    FROM days, target WHERE d >= first_day AND d < first_day + INTERVAL 1 MONTH
),
counts AS (
    SELECT r.customer_id, a.product_group_name, count(*) AS n
    FROM rows r LEFT JOIN articles a ON a.article_id = r.article_id GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_group_name ASC NULLS LAST) AS rn,
           count(product_group_name) OVER (PARTITION BY customer_id) AS groups
    FROM counts
)
SELECT customer_id, product_group_name AS most_freq_product_group_name, groups AS number_of_product_groups
FROM ranked WHERE rn = 1
