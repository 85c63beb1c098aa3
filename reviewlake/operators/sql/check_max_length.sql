-- Values longer than their limit once trailing spaces are dropped.
SELECT DISTINCT * FROM (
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
    FROM products WHERE length(rtrim(product_image, ' ')) > 250)
