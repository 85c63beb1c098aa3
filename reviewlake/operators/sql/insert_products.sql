-- Outcome of each new-product request: ids are the snapshot's largest id plus seq.
WITH t AS (
    SELECT seq, CASE WHEN regexp_matches(user_id, '\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z') THEN lower(user_id) END AS uid, product_name,
           product_description, coalesce(product_image, '') AS image
    FROM product_requests),
j AS (
    SELECT seq,
           CASE WHEN uid IS NULL THEN 'invalid user id'
                WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.uid) THEN 'unknown user'
                WHEN product_name IS NULL THEN 'missing product name'
                WHEN length(rtrim(product_name, ' ')) > 150 THEN 'Value Too Long'
                WHEN product_description IS NULL THEN 'missing product description'
                WHEN length(rtrim(image, ' ')) > 250 THEN 'Value Too Long' END AS reason
    FROM t)
SELECT seq, reason IS NULL AS accepted,
       CASE WHEN reason IS NULL THEN (SELECT max(product_id) FROM products) + seq END AS product_id,
       reason
FROM j
