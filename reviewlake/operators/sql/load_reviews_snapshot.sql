-- Every stored review row as stored.
SELECT review_id, user_id, reviews_product_id, review_message, rating, created_at FROM reviews
