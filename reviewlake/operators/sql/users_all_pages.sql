-- Every page of 25 accounts in id order as JSON, with the total number of accounts.
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY user_id) AS pos FROM users)
SELECT CAST((pos - 1) // 25 + 1 AS BIGINT) AS page, (SELECT count(*) FROM users) AS count,
       CAST(to_json(list(struct_pack(user_id := user_id, first_name := first_name, last_name := last_name, email := email, cover_photo := cover_photo, display_picture := display_picture, bio_description := bio_description) ORDER BY pos)) AS VARCHAR) AS rows
FROM ranked GROUP BY 1
