-- Per (reviewer, reviewed product id): latest time, count, one-place truncated average.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT user_id, reviews_product_id, max(created_at) AS latest_review_date, count(*) AS count,
       CAST(CAST((sum(rating) * 10) // nullif(count(rating), 0) AS BIGINT) * 0.1 AS DECIMAL(3,1))
           AS average_rating
FROM r GROUP BY user_id, reviews_product_id
