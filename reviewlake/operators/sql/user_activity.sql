-- Per (reviewer, existing product): activity, with the product's owner as user_id.
WITH r AS (SELECT DISTINCT * FROM reviews),
t AS (
    SELECT user_id AS reviewer_id, reviews_product_id, count(*) AS count,
           CAST(CAST((sum(rating) * 10) // nullif(count(rating), 0) AS BIGINT) * 0.1
                AS DECIMAL(3,1)) AS average_rating,
           max(created_at) AS latest_review_date
    FROM r GROUP BY user_id, reviews_product_id)
SELECT t.reviewer_id, p.product_id, p.product_name, p.product_description, p.product_image,
       t.count, t.average_rating, t.latest_review_date, p.user_id
FROM t JOIN products p ON p.product_id = t.reviews_product_id
