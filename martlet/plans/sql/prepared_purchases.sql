-- Purchases of the latest three months with EUR prices, repaired ids and product group.
WITH days AS (
    SELECT *, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
target AS (SELECT date_trunc('month', max(d))::DATE AS first_day FROM days),
rows AS (
    SELECT DISTINCT row_num, d, customer_id, article_id, price,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM days, target
    WHERE d >= first_day - INTERVAL 2 MONTH AND d < first_day + INTERVAL 1 MONTH
),
converted AS (
    SELECT row_num, d AS t_dat, customer_id,
           CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END AS article_id,
           CAST(CAST(price * (
               CASE WHEN norm IS NULL OR NOT json_valid(norm) OR NOT starts_with(ltrim(norm), '{') THEN NULL
                    WHEN regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) = '' THEN 1.0
                    ELSE CAST(regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) AS DOUBLE) END
           ) AS VARCHAR) AS DECIMAL(38, 20)) AS price
    FROM rows
)
SELECT c.row_num, c.t_dat, c.customer_id, c.article_id, c.price, a.product_group_name
FROM converted c LEFT JOIN articles a ON a.article_id = c.article_id
