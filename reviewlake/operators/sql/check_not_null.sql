-- NULLs in required columns, one row per (table, row id, column).
SELECT DISTINCT * FROM (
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
                         rating IS NULL, created_at IS NULL]) AS missing FROM reviews) WHERE missing)
