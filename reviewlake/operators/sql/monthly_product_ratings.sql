-- Per reviewed product id and UTC month: review count and one-place truncated average.
WITH r AS (SELECT DISTINCT review_id, reviews_product_id, rating, created_at FROM reviews)
SELECT reviews_product_id,
       CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month,
       count(*) AS count,
       CAST(CAST((sum(rating) * 10) // nullif(count(rating), 0) AS BIGINT) * 0.1 AS DECIMAL(3,1))
           AS average_rating
FROM r GROUP BY ALL
