-- EUR rate and converted price per distinct row_num.
WITH rows AS (
    SELECT DISTINCT row_num, price, replace(upper(current_exchange_rate), '''', '"') AS norm FROM purchases
),
rated AS (
    SELECT row_num, price,
           CASE WHEN norm IS NULL OR NOT json_valid(norm) OR NOT starts_with(ltrim(norm), '{') THEN NULL
                WHEN regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) = '' THEN 1.0
                ELSE CAST(regexp_extract(norm, '.*"EUR"\s*:\s*([-+0-9.eE]+)', 1) AS DOUBLE) END AS rate
    FROM rows
)
SELECT row_num, rate, CAST(CAST(price * rate AS VARCHAR) AS DECIMAL(38, 20)) AS price_converted FROM rated
