-- Buyers, EUR spend, loyal buyers and offers per month-end date and age band over the level-3
-- loyalty marts of every month.
WITH history AS (
WITH days AS (
    SELECT *, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
first_month AS (
    SELECT year(min(d)) * 12 + month(min(d)) - 1 AS m_first FROM days
),
rows AS (
    SELECT DISTINCT row_num, d, customer_id, article_id, price,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM days WHERE d IS NOT NULL
),
converted AS (
    SELECT row_num, customer_id, date_trunc('month', d)::DATE AS month,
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
        PARTITION BY month, customer_id
        ORDER BY price DESC NULLS LAST, row_num, article_id) AS rn
    FROM enriched
),
group_counts AS (
    SELECT month, customer_id, product_group_name, count(*) AS n FROM enriched GROUP BY ALL
),
favourite AS (
    SELECT month, customer_id, product_group_name,
           row_number() OVER (PARTITION BY month, customer_id
                              ORDER BY n DESC, product_group_name ASC NULLS LAST) AS rn
    FROM group_counts
),
spend AS (
    SELECT month, customer_id, sum(price) AS transaction_amount, count(price) AS number_of_articles,
           count(DISTINCT product_group_name) AS number_of_product_groups
    FROM enriched GROUP BY month, customer_id
),
active AS (
    SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS m
    FROM days WHERE d IS NOT NULL AND customer_id IS NOT NULL
),
islands AS (
    SELECT customer_id, m, m - row_number() OVER (PARTITION BY customer_id ORDER BY m) AS island FROM active
),
streaks AS (
    SELECT customer_id, m, row_number() OVER (PARTITION BY customer_id, island ORDER BY m) AS streak FROM islands
),
dim AS (
    SELECT DISTINCT customer_id, TRY_CAST(trim(age) AS DOUBLE) AS age,
           club_member_status, fashion_news_frequency
    FROM customers
),
assembled AS (
    SELECT s.*, greatest(1, least(3, year(s.month) * 12 + month(s.month) - 1 - fm.m_first + 1)) AS lvl,
           k.article_id AS most_exp_article_id,
           f.product_group_name AS most_freq_product_group_name,
           CASE WHEN s.customer_id IS NULL THEN 1 ELSE st.streak END AS streak,
           c.age, c.club_member_status, c.fashion_news_frequency
    FROM spend s
    CROSS JOIN first_month fm
    LEFT JOIN ranked k ON k.month = s.month AND k.customer_id IS NOT DISTINCT FROM s.customer_id AND k.rn = 1
    LEFT JOIN favourite f ON f.month = s.month AND f.customer_id IS NOT DISTINCT FROM s.customer_id AND f.rn = 1
    LEFT JOIN streaks st ON st.customer_id = s.customer_id AND st.m = year(s.month) * 12 + month(s.month) - 1
    LEFT JOIN dim c ON c.customer_id = s.customer_id
)
SELECT strftime(last_day(month), '%Y-%m-%d') AS part_date,
       customer_id,
       CASE WHEN age < 23 THEN 'S' WHEN age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age,
       transaction_amount,
       'EUR' AS dm_currency,
       most_exp_article_id,
       number_of_articles,
       number_of_product_groups,
       most_freq_product_group_name,
       CAST(least(streak, lvl) AS INTEGER) AS loyal_months_nr,
       CAST(streak >= lvl AS INTEGER) AS customer_loyalty,
       CAST(streak >= lvl AND club_member_status IS NOT DISTINCT FROM 'ACTIVE'
            AND fashion_news_frequency IS NOT DISTINCT FROM 'Regularly' AS INTEGER) AS offer
FROM assembled
)
SELECT part_date, customer_group_by_age, count(*) AS buyers, sum(transaction_amount) AS spend,
       count(*) FILTER (WHERE customer_loyalty = 1) AS loyal, count(*) FILTER (WHERE offer = 1) AS offers
FROM history GROUP BY ALL
