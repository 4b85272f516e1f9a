-- One row per customer with the age text trimmed and read as a number.
SELECT DISTINCT customer_id, fn, active, club_member_status, fashion_news_frequency,
       TRY_CAST(trim(age) AS DOUBLE) AS age, postal_code
FROM customers
