-- Every product with its review count and one-place truncated average rating.
WITH r AS (SELECT DISTINCT * FROM reviews),
s AS (
    SELECT reviews_product_id, count(*) AS count,
           CAST((sum(rating) * 10) // nullif(count(rating), 0) AS BIGINT) * 0.1 AS a
    FROM r GROUP BY reviews_product_id)
SELECT p.product_id, p.user_id, p.product_name, p.product_description, p.product_image,
       p.created_at, s.reviews_product_id, s.count, CAST(s.a AS DECIMAL(3,1)) AS average_rating
FROM products p LEFT JOIN s ON p.product_id = s.reviews_product_id
