-- Each month's reviewers by number of written reviews, then by id, from 1.
WITH w AS (
    SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, user_id, count(*) AS written_count
    FROM (SELECT DISTINCT review_id, user_id, review_message, created_at FROM reviews)
    WHERE review_message <> '' GROUP BY ALL)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY written_count DESC, w.user_id) AS position,
       w.user_id, first_name, display_picture, written_count
FROM w LEFT JOIN users u ON w.user_id = u.user_id
