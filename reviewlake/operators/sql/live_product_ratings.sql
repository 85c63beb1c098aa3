-- Per reviewed product id: review count and one-place truncated average.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT reviews_product_id, count(*) AS count,
       CAST(CAST((sum(rating) * 10) // nullif(count(rating), 0) AS BIGINT) * 0.1 AS DECIMAL(3,1))
           AS average_rating
FROM r GROUP BY reviews_product_id
