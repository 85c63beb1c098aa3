-- Per products row: two-place truncated average, NULL without rated reviews.
WITH r AS (SELECT DISTINCT * FROM reviews),
a AS (
    SELECT reviews_product_id,
           CAST(CAST((sum(rating) * 100) // nullif(count(rating), 0) AS BIGINT) * 0.01
                AS DECIMAL(4,2)) AS average_rating
    FROM r GROUP BY reviews_product_id)
SELECT p.product_id, a.average_rating
FROM products p LEFT JOIN a ON p.product_id = a.reviews_product_id
