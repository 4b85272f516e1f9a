-- EUR revenue, priced items, rows and distinct buyers per month and sales channel.
WITH rows AS (
    SELECT DISTINCT row_num, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d, customer_id, price, sales_channel_id,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM purchases
),
converted AS (
    SELECT date_trunc('month', d)::DATE AS month, sales_channel_id, customer_id,
           CAST(CAST(price * (
               CASE WHEN norm IS NULL OR NOT json_valid(norm) OR NOT starts_with(ltrim(norm), '{') THEN NULL
                    WHEN regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) = '' THEN 1.0
                    ELSE CAST(regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) AS DOUBLE) END
           ) AS VARCHAR) AS DECIMAL(38, 20)) AS price
    FROM rows WHERE d IS NOT NULL
)
SELECT month, sales_channel_id, sum(price) AS revenue, count(price) AS items, count(*) AS "rows",
       count(DISTINCT customer_id) AS buyers
FROM converted GROUP BY month, sales_channel_id
