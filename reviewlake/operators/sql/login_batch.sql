-- Each login attempt resolved to the lowest account id holding its exact email.
WITH a AS (SELECT email, min(user_id) AS uid FROM users WHERE email IS NOT NULL GROUP BY email),
j AS (
    SELECT l.seq,
           CASE WHEN coalesce(l.email, '') = '' OR coalesce(l.password, '') = ''
                    THEN 'Missing Credentials'
                WHEN NOT (length(l.email) <= 255 AND regexp_matches(l.email,
                          '\A\w+(?:[.-]\w+)*@\w+(?:[.-]\w+)*\.\w{2,3}\z'))
                    THEN 'Invalid Email'
                WHEN a.uid IS NULL THEN 'User Doesn''t exists!'
                ELSE 'matched' END AS status,
           a.uid
    FROM login_requests l LEFT JOIN a ON l.email = a.email)
SELECT seq, status, CASE WHEN status = 'matched' THEN uid END AS user_id FROM j
