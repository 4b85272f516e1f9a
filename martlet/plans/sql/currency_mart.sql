-- Currency mart (EUR) for the latest month holding a readable purchase day: prices converted
-- with each row's own rate text, article ids re-padded to ten characters.
WITH days AS (
    SELECT *, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
target AS (
    SELECT date_trunc('month', max(d))::DATE AS first_day FROM days
),
rows AS (
    SELECT DISTINCT row_num, d, customer_id, article_id, price,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM days, target
    WHERE d >= first_day AND d < first_day + INTERVAL 1 MONTH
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
enriched AS (
    SELECT c.*, a.product_group_name
    FROM converted c LEFT JOIN articles a ON a.article_id = c.article_id
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY price DESC NULLS LAST, row_num, article_id) AS rn
    FROM enriched
),
spend AS (
    SELECT customer_id, sum(price) AS transaction_amount, count(price) AS number_of_articles,
           count(DISTINCT product_group_name) AS number_of_product_groups
    FROM enriched GROUP BY customer_id
),
dim AS (
    SELECT DISTINCT customer_id, TRY_CAST(trim(age) AS DOUBLE) AS age FROM customers
)
SELECT strftime(t.first_day, '%Y-%m') AS part_date,
       s.customer_id,
       CASE WHEN c.age < 23 THEN 'S' WHEN c.age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age,
       s.transaction_amount,
       k.article_id AS most_exp_article_id,
       s.number_of_articles,
       s.number_of_product_groups,
       'EUR' AS dm_currency
FROM spend s
CROSS JOIN target t
LEFT JOIN ranked k ON k.customer_id IS NOT DISTINCT FROM s.customer_id AND k.rn = 1
LEFT JOIN dim c ON c.customer_id = s.customer_id
