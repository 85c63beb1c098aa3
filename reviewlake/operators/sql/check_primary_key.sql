-- Key values stored more than once, and NULL keys, per snapshot.
SELECT 'users' AS table_name, user_id AS key_value, count(*) AS rows FROM users
GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
UNION ALL
SELECT 'products', CAST(product_id AS VARCHAR), count(*) FROM products
GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'reviews', CAST(review_id AS VARCHAR), count(*) FROM reviews
GROUP BY review_id HAVING count(*) > 1 OR review_id IS NULL
