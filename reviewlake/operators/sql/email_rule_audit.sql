-- Stored accounts whose email is missing or fails the email rule.
SELECT user_id, email,
       CASE WHEN coalesce(email, '') = '' THEN 'missing' ELSE 'invalid' END AS reason
FROM users
WHERE coalesce(email, '') = '' OR NOT (length(email) <= 255 AND regexp_matches(email, '\A\w+(?:[.-]\w+)*@\w+(?:[.-]\w+)*\.\w{2,3}\z'))
