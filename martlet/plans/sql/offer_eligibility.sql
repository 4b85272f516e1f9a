-- Active club members receiving news regularly, compared exactly.
SELECT DISTINCT customer_id,
       coalesce(club_member_status = 'ACTIVE' AND fashion_news_frequency = 'Regularly', false) AS eligible
FROM customers
