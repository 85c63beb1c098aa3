-- Violations per table and check, zero counts included.
WITH nn AS (SELECT DISTINCT * FROM (
    SELECT 'users' AS table_name, user_id AS row_id, c AS column_name
    FROM (SELECT user_id, unnest(['user_id', 'first_name', 'last_name', 'email', 'password']) AS c,
                 unnest([user_id IS NULL, first_name IS NULL, last_name IS NULL, email IS NULL,
                         password IS NULL]) AS missing FROM users) WHERE missing
    UNION ALL
    SELECT 'products', CAST(product_id AS VARCHAR), c
    FROM (SELECT product_id, unnest(['product_id', 'user_id', 'product_name', 'product_description',
                                     'product_image', 'created_at']) AS c,
                 unnest([product_id IS NULL, user_id IS NULL, product_name IS NULL,
                         product_description IS NULL, product_image IS NULL,
                         created_at IS NULL]) AS missing FROM products) WHERE missing
    UNION ALL
    SELECT 'reviews', CAST(review_id AS VARCHAR), c
    FROM (SELECT review_id, unnest(['review_id', 'user_id', 'reviews_product_id', 'rating',
                                    'created_at']) AS c,
                 unnest([review_id IS NULL, user_id IS NULL, reviews_product_id IS NULL,
                         rating IS NULL, created_at IS NULL]) AS missing FROM reviews) WHERE missing)),
ml AS (SELECT DISTINCT * FROM (
    SELECT 'users' AS table_name, user_id AS row_id, 'first_name' AS column_name,
           CAST(length(first_name) AS INTEGER) AS length
    FROM users WHERE length(rtrim(first_name, ' ')) > 255
    UNION ALL SELECT 'users', user_id, 'last_name', length(last_name) FROM users
    WHERE length(rtrim(last_name, ' ')) > 255
    UNION ALL SELECT 'users', user_id, 'email', length(email) FROM users
    WHERE length(rtrim(email, ' ')) > 255
    UNION ALL SELECT 'users', user_id, 'password', length(password) FROM users
    WHERE length(rtrim(password, ' ')) > 255
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'product_name', length(product_name)
    FROM products WHERE length(rtrim(product_name, ' ')) > 150
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'product_image', length(product_image)
    FROM products WHERE length(rtrim(product_image, ' ')) > 250)),
rr AS (SELECT DISTINCT review_id, rating FROM reviews
WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)),
pk AS (SELECT 'users' AS table_name, user_id AS key_value, count(*) AS rows FROM users
GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
UNION ALL
SELECT 'products', CAST(product_id AS VARCHAR), count(*) FROM products
GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'reviews', CAST(review_id AS VARCHAR), count(*) FROM reviews
GROUP BY review_id HAVING count(*) > 1 OR review_id IS NULL),
fk AS (SELECT DISTINCT * FROM (
    SELECT 'products' AS table_name, CAST(p.product_id AS VARCHAR) AS row_id,
           'user_id' AS column_name, p.user_id AS value
    FROM products p WHERE p.user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id)
    UNION ALL
    SELECT 'reviews', CAST(r.review_id AS VARCHAR), 'user_id', r.user_id
    FROM reviews r WHERE r.user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
    UNION ALL
    SELECT 'reviews', CAST(r.review_id AS VARCHAR), 'reviews_product_id',
           CAST(r.reviews_product_id AS VARCHAR)
    FROM reviews r WHERE r.reviews_product_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.reviews_product_id))),
checks(table_name, check_name) AS (VALUES
    ('users', 'not_null'), ('users', 'max_length'), ('users', 'primary_key'),
    ('products', 'not_null'), ('products', 'max_length'), ('products', 'primary_key'),
    ('products', 'foreign_key'), ('reviews', 'not_null'), ('reviews', 'rating_range'),
    ('reviews', 'primary_key'), ('reviews', 'foreign_key')),
found AS (
    SELECT table_name, 'not_null' AS check_name, count(DISTINCT row_id) AS n FROM nn GROUP BY 1
    UNION ALL SELECT table_name, 'max_length', count(DISTINCT row_id) FROM ml GROUP BY 1
    UNION ALL SELECT 'reviews', 'rating_range', count(DISTINCT review_id) FROM rr
    UNION ALL SELECT table_name, 'primary_key', count(*) FROM pk GROUP BY 1
    UNION ALL SELECT table_name, 'foreign_key', count(DISTINCT row_id) FROM fk GROUP BY 1)
SELECT c.table_name, c.check_name, CAST(coalesce(f.n, 0) AS BIGINT) AS violations
FROM checks c LEFT JOIN found f ON c.table_name = f.table_name AND c.check_name = f.check_name
