-- The first 25 accounts in id order.
SELECT user_id, first_name, last_name, email, cover_photo, display_picture, bio_description,
       row_number() OVER (ORDER BY user_id) AS position
FROM users ORDER BY user_id LIMIT 25
