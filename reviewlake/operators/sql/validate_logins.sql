-- First validation failure of each login request.
SELECT seq,
       CASE WHEN coalesce(email, '') = '' OR coalesce(password, '') = '' THEN 'Missing Credentials'
            WHEN NOT (length(email) <= 255 AND regexp_matches(email, '\A\w+(?:[.-]\w+)*@\w+(?:[.-]\w+)*\.\w{2,3}\z')) THEN 'Invalid Email' END AS reason
FROM login_requests
