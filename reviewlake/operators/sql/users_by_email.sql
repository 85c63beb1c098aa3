-- Accounts holding the email shared by the most accounts (ties: smallest email).
WITH e AS (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email
           ORDER BY count(*) DESC, email LIMIT 1)
SELECT user_id, first_name, last_name, email, cover_photo, display_picture, bio_description
FROM users WHERE email = (SELECT email FROM e)
