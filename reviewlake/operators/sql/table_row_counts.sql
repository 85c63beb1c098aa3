-- Stored rows and distinct non-NULL keys per snapshot.
SELECT 'users' AS table_name, count(*) AS rows, count(DISTINCT user_id) AS keys FROM users
UNION ALL
SELECT 'products', count(*), count(DISTINCT product_id) FROM products
UNION ALL
SELECT 'reviews', count(*), count(DISTINCT review_id) FROM reviews
