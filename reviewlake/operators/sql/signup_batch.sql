-- Status of each signup; account ids are random and left out.
WITH s AS (
    SELECT *,
           CASE WHEN coalesce(email, '') = '' OR coalesce(first_name, '') = ''
                     OR coalesce(last_name, '') = '' OR coalesce(password, '') = ''
                    THEN 'Missing Credentials'
                WHEN NOT (length(email) <= 255 AND regexp_matches(email, '\A\w+(?:[.-]\w+)*@\w+(?:[.-]\w+)*\.\w{2,3}\z')) THEN 'Invalid Email' END AS pre,
           EXISTS (SELECT 1 FROM users u WHERE u.email = signup_requests.email) AS taken,
           coalesce(length(rtrim(first_name, ' ')) > 255 OR length(rtrim(last_name, ' ')) > 255
                    OR length(rtrim(email, ' ')) > 255 OR length(rtrim(password, ' ')) > 255,
                    false) AS too_long
    FROM signup_requests),
firsts AS (SELECT email, min(seq) AS first_ok FROM s WHERE pre IS NULL AND NOT taken AND NOT too_long
           GROUP BY email),
j AS (
    SELECT s.seq,
           CASE WHEN pre IS NOT NULL THEN pre
                WHEN taken THEN 'User already exist!'
                WHEN f.first_ok IS NOT NULL AND s.seq > f.first_ok THEN 'User already exist!'
                WHEN too_long THEN 'Value Too Long'
                ELSE 'accepted' END AS status
    FROM s LEFT JOIN firsts f ON s.email = f.email)
SELECT seq, status FROM j
