WITH months AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM reviews
), firsts AS (
    SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later,
       cohort_size, count(*) AS active_reviewers
FROM months JOIN firsts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
