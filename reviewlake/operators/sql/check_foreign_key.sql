-- Non-NULL references that name no parent row.
SELECT DISTINCT * FROM (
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
      AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.reviews_product_id))
