-- Every account without its password.
SELECT user_id, first_name, last_name, email, cover_photo, display_picture, bio_description
FROM users
