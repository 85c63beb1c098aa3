-- Per reviewed product id: reviews at each rating 1 to 5, and the others.
WITH r AS (SELECT DISTINCT review_id, reviews_product_id, rating FROM reviews)
SELECT reviews_product_id,
       count(*) FILTER (WHERE rating = 1) AS rating_1,
       count(*) FILTER (WHERE rating = 2) AS rating_2,
       count(*) FILTER (WHERE rating = 3) AS rating_3,
       count(*) FILTER (WHERE rating = 4) AS rating_4,
       count(*) FILTER (WHERE rating = 5) AS rating_5,
       count(*) FILTER (WHERE rating IS NULL OR rating < 1 OR rating > 5) AS other_ratings
FROM r GROUP BY reviews_product_id
