-- Every review once with its author's first name and picture.
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT r.review_id, r.user_id, r.reviews_product_id, r.review_message, r.rating, r.created_at,
       u.first_name, u.display_picture
FROM r LEFT JOIN users u ON r.user_id = u.user_id
