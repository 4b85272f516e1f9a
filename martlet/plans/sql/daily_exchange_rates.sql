-- Per day, currency and target: the rate that most purchases name (ties: the smaller), and how many name another.
WITH sent AS (
    SELECT DISTINCT row_num, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d, upper(trim(currency)) AS currency,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM purchases
),
readable AS (
    SELECT * FROM sent WHERE d IS NOT NULL AND norm IS NOT NULL AND json_valid(norm) AND starts_with(ltrim(norm), '{')
),
named AS (
    SELECT row_num, d, currency, unnest(json_keys(norm)) AS target,
           CAST(unnest(regexp_extract_all(norm, ':\s*([-+0-9.eE]+)', 1)) AS DOUBLE) AS rate,
           unnest(range(1, len(json_keys(norm)) + 1)) AS place
    FROM readable
),
last_named AS (
    SELECT row_num, d, currency, trim(target) AS target, max_by(rate, place) AS rate FROM named GROUP BY ALL
),
counts AS (
    SELECT d, currency, target, rate, count(*) AS n FROM last_named GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY d, currency, target ORDER BY n DESC, rate) AS place,
           sum(n) OVER (PARTITION BY d, currency, target) AS total
    FROM counts
)
SELECT d AS t_dat, currency, target, rate, CAST(total AS BIGINT) AS "rows", CAST(total - n AS BIGINT) AS deviating
FROM ranked WHERE place = 1
