-- The 25 accounts after cursor 80000000-0000-4000-8000-000000000000.
SELECT user_id, first_name, last_name, email, cover_photo, display_picture, bio_description,
       row_number() OVER (ORDER BY user_id) AS position
FROM users WHERE user_id > '80000000-0000-4000-8000-000000000000'
ORDER BY user_id LIMIT 25
