-- Page 3 of 25 accounts in id order as JSON, with the total number of accounts.
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY user_id) AS pos FROM users),
page AS (SELECT * FROM ranked WHERE pos > 50 AND pos <= 75)
SELECT (SELECT count(*) FROM users) AS count,
       (SELECT CAST(to_json(list(struct_pack(user_id := user_id, first_name := first_name, last_name := last_name, email := email, cover_photo := cover_photo, display_picture := display_picture, bio_description := bio_description) ORDER BY pos)) AS VARCHAR) FROM page) AS rows
