-- Purchases whose re-padded article id names no article, per month and id.
WITH rows AS (
    SELECT DISTINCT row_num, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d, customer_id,
           CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END AS article_id_fixed
    FROM purchases
)
SELECT date_trunc('month', d)::DATE AS month, article_id_fixed, count(*) AS "rows",
       count(DISTINCT customer_id) AS buyers
FROM rows
WHERE d IS NOT NULL AND article_id_fixed IS NOT NULL
  AND article_id_fixed NOT IN (SELECT article_id FROM articles WHERE article_id IS NOT NULL)
GROUP BY ALL
