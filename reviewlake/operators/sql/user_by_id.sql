-- The first account in id order, looked up by its id.
SELECT user_id, first_name, last_name, email, cover_photo, display_picture, bio_description
FROM users WHERE user_id = (SELECT min(user_id) FROM users)
