-- Products of every owner.
SELECT product_id, user_id, product_name, product_description, product_image, created_at
FROM products WHERE user_id IS NOT NULL
