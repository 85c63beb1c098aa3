-- The page (of 25) every account lands on in id order.
SELECT user_id, CAST((row_number() OVER (ORDER BY user_id) - 1) // 25 + 1 AS BIGINT) AS page
FROM users
