-- Per customer: first and last purchase month, active months, longest run of consecutive
-- months, total EUR spend and priced items.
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
    FROM rows WHERE d IS NOT NULL AND customer_id IS NOT NULL
),
months AS (
    SELECT DISTINCT customer_id, year(month) * 12 + month(month) AS m FROM converted
),
islands AS (
    SELECT customer_id, m - row_number() OVER (PARTITION BY customer_id ORDER BY m) AS island FROM months
),
runs AS (
    SELECT customer_id, max(n) AS longest FROM (SELECT customer_id, island, count(*) AS n FROM islands GROUP BY ALL) GROUP BY customer_id
)
SELECT c.customer_id, min(month) AS first_month, max(month) AS last_month,
       CAST(count(DISTINCT month) AS INTEGER) AS active_months, CAST(any_value(r.longest) AS INTEGER) AS longest_streak,
       sum(price) AS total_spend, count(price) AS items
FROM converted c JOIN runs r ON r.customer_id = c.customer_id
GROUP BY c.customer_id
