-- Each account with each product it owns.
SELECT u.user_id, u.first_name || ' ' || u.last_name AS display_name, u.email, u.cover_photo,
       u.display_picture, p.product_id, p.product_name, p.product_description
FROM users u LEFT JOIN products p ON p.user_id = u.user_id
