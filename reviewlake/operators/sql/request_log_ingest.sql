-- Every request of the nine logs with its other fields as a JSON object.
SELECT seq, 'signup_requests' AS log_name, received_at, CAST(json_object('first_name', first_name, 'last_name', last_name, 'email', email, 'password', password, 'cover_photo', cover_photo, 'display_picture', display_picture) AS VARCHAR) AS body FROM signup_requests
UNION ALL
SELECT seq, 'login_requests' AS log_name, received_at, CAST(json_object('email', email, 'password', password) AS VARCHAR) AS body FROM login_requests
UNION ALL
SELECT seq, 'profile_patches' AS log_name, received_at, CAST(json_object('actor_id', actor_id, 'user_id', user_id, 'first_name', first_name, 'last_name', last_name, 'bio_description', bio_description, 'display_picture', display_picture, 'cover_photo', cover_photo) AS VARCHAR) AS body FROM profile_patches
UNION ALL
SELECT seq, 'product_requests' AS log_name, received_at, CAST(json_object('user_id', user_id, 'product_name', product_name, 'product_description', product_description, 'product_image', product_image) AS VARCHAR) AS body FROM product_requests
UNION ALL
SELECT seq, 'review_requests' AS log_name, received_at, CAST(json_object('reviews_product_id', reviews_product_id, 'user_id', user_id, 'review_message', review_message, 'rating', rating) AS VARCHAR) AS body FROM review_requests
UNION ALL
SELECT seq, 'review_updates' AS log_name, received_at, CAST(json_object('review_id', review_id, 'review_message', review_message, 'rating', rating) AS VARCHAR) AS body FROM review_updates
UNION ALL
SELECT seq, 'product_updates' AS log_name, received_at, CAST(json_object('product_id', product_id, 'product_name', product_name, 'product_description', product_description) AS VARCHAR) AS body FROM product_updates
UNION ALL
SELECT seq, 'review_deletes' AS log_name, received_at, CAST(json_object('review_id', review_id) AS VARCHAR) AS body FROM review_deletes
UNION ALL
SELECT seq, 'product_deletes' AS log_name, received_at, CAST(json_object('product_id', product_id) AS VARCHAR) AS body FROM product_deletes
