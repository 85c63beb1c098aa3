-- Every review once.
SELECT DISTINCT review_id, user_id, reviews_product_id, review_message, rating, created_at
FROM reviews
