-- Re-padded article ids and whether they name a known article.
WITH rows AS (
    SELECT DISTINCT row_num, article_id,
           CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END AS article_id_fixed
    FROM purchases
)
SELECT r.row_num, r.article_id, r.article_id_fixed, a.article_id IS NOT NULL AS known
FROM rows r LEFT JOIN articles a ON a.article_id = r.article_id_fixed
