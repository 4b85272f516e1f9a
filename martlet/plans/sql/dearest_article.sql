-- Dearest article (EUR prices) per buyer of the latest month.
WITH days AS (
    SELECT *, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
target AS (SELECT date_trunc('month', max(d))::DATE AS first_day FROM days),
rows AS (
    SELECT DISTINCT row_num, customer_id, article_id, price,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM days, target WHERE d >= first_day AND d < first_day + INTERVAL 1 MONTH
),
converted AS (
    SELECT row_num, customer_id,
           CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END AS article_id,
           CAST(CAST(price * (
               CASE WHEN norm IS NULL OR NOT json_valid(norm) OR NOT starts_with(ltrim(norm), '{') THEN NULL
                    WHEN regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) = '' THEN 1.0
                    ELSE CAST(regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) AS DOUBLE) END
           ) AS VARCHAR) AS DECIMAL(38, 20)) AS price
    FROM rows
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY price DESC NULLS LAST, row_num, article_id) AS rn
    FROM converted
)
SELECT customer_id, article_id AS most_exp_article_id, price AS max_price FROM ranked WHERE rn = 1
