-- Accounts touched by an allowed profile edit, in final form.
WITH ok AS (
    SELECT * FROM profile_patches
    WHERE actor_id IS NOT NULL AND actor_id = user_id
      AND NOT (coalesce(length(rtrim(first_name, ' ')), 0) > 255 OR coalesce(length(rtrim(last_name, ' ')), 0) > 255 OR coalesce(length(rtrim(bio_description, ' ')), 0) > 255
               OR coalesce(length(rtrim(display_picture, ' ')), 0) > 255 OR coalesce(length(rtrim(cover_photo, ' ')), 0) > 255)),
l AS (
    SELECT user_id,
           arg_max(first_name, seq) FILTER (WHERE first_name IS NOT NULL) AS fn,
           arg_max(last_name, seq) FILTER (WHERE last_name IS NOT NULL) AS ln,
           arg_max(bio_description, seq) FILTER (WHERE bio_description IS NOT NULL) AS bio,
           arg_max(display_picture, seq) FILTER (WHERE display_picture IS NOT NULL) AS dp,
           arg_max(cover_photo, seq) FILTER (WHERE cover_photo IS NOT NULL) AS cp
    FROM ok GROUP BY user_id)
SELECT u.user_id, coalesce(l.fn, u.first_name) AS first_name,
       coalesce(l.ln, u.last_name) AS last_name, u.email,
       coalesce(l.cp, u.cover_photo) AS cover_photo,
       coalesce(l.dp, u.display_picture) AS display_picture,
       coalesce(l.bio, u.bio_description) AS bio_description
FROM users u JOIN l ON u.user_id = l.user_id
