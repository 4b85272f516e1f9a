-- Revenue (EUR), priced items and distinct buyers per month and product group, plus one total
-- row per month.
WITH rows AS (
    SELECT DISTINCT row_num, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d, customer_id, article_id, price,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM purchases
),
converted AS (
    SELECT date_trunc('month', d)::DATE AS month, customer_id,
           CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END AS article_id,
           CAST(CAST(price * (
               CASE WHEN norm IS NULL OR NOT json_valid(norm) OR NOT starts_with(ltrim(norm), '{') THEN NULL
                    WHEN regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) = '' THEN 1.0
                    ELSE CAST(regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) AS DOUBLE) END
           ) AS VARCHAR) AS DECIMAL(38, 20)) AS price
    FROM rows WHERE d IS NOT NULL
),
enriched AS (
    SELECT c.*, a.product_group_name FROM converted c LEFT JOIN articles a ON a.article_id = c.article_id
)
SELECT month, product_group_name, false AS is_total, sum(price) AS revenue, count(price) AS items,
       count(DISTINCT customer_id) AS buyers
FROM enriched GROUP BY month, product_group_name
UNION ALL
SELECT month, NULL, true, sum(price), count(price), count(DISTINCT customer_id)
FROM enriched GROUP BY month
