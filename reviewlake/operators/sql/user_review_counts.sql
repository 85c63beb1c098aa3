-- Per account: written reviews, ratings and non-NULL messages.
WITH r AS (SELECT DISTINCT * FROM reviews),
c AS (
    SELECT user_id, count(*) FILTER (WHERE review_message <> '') AS w,
           count(rating) AS rc, count(review_message) AS mc
    FROM r GROUP BY user_id)
SELECT u.user_id, CAST(coalesce(c.w, 0) AS BIGINT) AS written_count,
       CAST(coalesce(c.rc, 0) AS BIGINT) AS rating_count,
       CAST(coalesce(c.mc, 0) AS BIGINT) AS message_count
FROM users u LEFT JOIN c ON u.user_id = c.user_id
