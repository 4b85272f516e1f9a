-- Spend (EUR), priced items and rows per month and customer over the whole history.
WITH rows AS (
    SELECT DISTINCT row_num, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d, customer_id, price,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM purchases
),
converted AS (
    SELECT date_trunc('month', d)::DATE AS month, customer_id,
           CAST(CAST(price * (
               CASE WHEN norm IS NULL OR NOT json_valid(norm) OR NOT starts_with(ltrim(norm), '{') THEN NULL
                    WHEN regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) = '' THEN 1.0
                    ELSE CAST(regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) AS DOUBLE) END
           ) AS VARCHAR) AS DECIMAL(38, 20)) AS price
    FROM rows WHERE d IS NOT NULL
)
SELECT month, customer_id, sum(price) AS transaction_amount, count(price) AS number_of_articles, count(*) AS "rows"
FROM converted GROUP BY month, customer_id
