-- Emails held by two or more accounts and the account a login picks.
SELECT email, count(*) AS accounts, min(user_id) AS login_user_id
FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
