-- Loyalty mart (EUR, loyalty level 3) for the latest month holding a readable purchase day,
-- written as the plain definition: streak = consecutive buying months ending at the target
-- month, capped at the effective level.
WITH days AS (
    SELECT *, try_strptime(t_dat, '%Y-%m-%d')::DATE AS d FROM purchases
),
bounds AS (
    SELECT date_trunc('month', max(d))::DATE AS first_day,
           year(max(d)) * 12 + month(max(d)) - 1 AS m_target,
           year(min(d)) * 12 + month(min(d)) - 1 AS m_first
    FROM days
),
params AS (
    SELECT *, greatest(1, least(3, m_target - m_first + 1)) AS lvl,
           last_day(first_day) AS part_day
    FROM bounds
),
rows AS (
    SELECT DISTINCT row_num, d, customer_id, article_id, price,
           replace(upper(current_exchange_rate), '''', '"') AS norm
    FROM days, params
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
group_counts AS (
    SELECT customer_id, product_group_name, count(*) AS n FROM enriched GROUP BY ALL
),
favourite AS (
    SELECT customer_id, product_group_name,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY n DESC, product_group_name ASC NULLS LAST) AS rn
    FROM group_counts
),
spend AS (
    SELECT customer_id, sum(price) AS transaction_amount, count(price) AS number_of_articles,
           count(DISTINCT product_group_name) AS number_of_product_groups
    FROM enriched GROUP BY customer_id
),
active AS (
    SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS m FROM days WHERE d IS NOT NULL
),
gaps AS (
    SELECT s.customer_id, min(r.k) AS first_gap
    FROM spend s, params p, range(0, 400) r(k)
    WHERE r.k < p.lvl AND s.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM active a WHERE a.customer_id = s.customer_id AND a.m = p.m_target - r.k)
    GROUP BY s.customer_id
),
dim AS (
    SELECT DISTINCT customer_id, TRY_CAST(trim(age) AS DOUBLE) AS age,
           club_member_status, fashion_news_frequency
    FROM customers
),
assembled AS (
    SELECT s.*, p.lvl, p.part_day, k.article_id AS most_exp_article_id,
           f.product_group_name AS most_freq_product_group_name,
           CAST(CASE WHEN s.customer_id IS NULL THEN 1 ELSE coalesce(g.first_gap, p.lvl) END AS INTEGER) AS loyal_months_nr,
           c.age, c.club_member_status, c.fashion_news_frequency
    FROM spend s
    CROSS JOIN params p
    LEFT JOIN ranked k ON k.customer_id IS NOT DISTINCT FROM s.customer_id AND k.rn = 1
    LEFT JOIN favourite f ON f.customer_id IS NOT DISTINCT FROM s.customer_id AND f.rn = 1
    LEFT JOIN gaps g ON g.customer_id = s.customer_id
    LEFT JOIN dim c ON c.customer_id = s.customer_id
)
SELECT strftime(part_day, '%Y-%m-%d') AS part_date,
       customer_id,
       CASE WHEN age < 23 THEN 'S' WHEN age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age,
       transaction_amount,
       'EUR' AS dm_currency,
       most_exp_article_id,
       number_of_articles,
       number_of_product_groups,
       most_freq_product_group_name,
       loyal_months_nr,
       CAST(loyal_months_nr = lvl AS INTEGER) AS customer_loyalty,
       CAST(loyal_months_nr = lvl AND club_member_status IS NOT DISTINCT FROM 'ACTIVE'
            AND fashion_news_frequency IS NOT DISTINCT FROM 'Regularly' AS INTEGER) AS offer
FROM assembled
