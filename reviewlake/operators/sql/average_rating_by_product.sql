-- Per reviewed product id: two-place truncated average.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT reviews_product_id,
       CAST(CAST((sum(rating) * 100) // nullif(count(rating), 0) AS BIGINT) * 0.01 AS DECIMAL(4,2))
           AS average_rating
FROM r GROUP BY reviews_product_id
