-- Reviews per product and UTC calendar day of creation.
WITH r AS (SELECT DISTINCT review_id, reviews_product_id, created_at FROM reviews)
SELECT reviews_product_id, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS reviews
FROM r GROUP BY ALL
