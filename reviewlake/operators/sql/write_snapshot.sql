-- The reviews snapshot read back after copying it to a new folder.
SELECT review_id, user_id, reviews_product_id, review_message, rating, created_at FROM reviews
