-- Outcome of each review request: ids are the snapshot's largest id plus seq.
WITH t AS (
    SELECT seq, CASE WHEN regexp_matches(trim(reviews_product_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(reviews_product_id, ' ') AS BIGINT) END AS pid,
           CASE WHEN regexp_matches(user_id, '\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z') THEN lower(user_id) END AS uid,
           CASE WHEN regexp_matches(trim(rating, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rt
    FROM review_requests),
j AS (
    SELECT seq,
           CASE WHEN pid IS NULL THEN 'invalid product id'
                WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.pid)
                    THEN 'unknown product'
                WHEN uid IS NULL THEN 'invalid user id'
                WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.uid) THEN 'unknown user'
                WHEN rt IS NULL OR rt < 1 OR rt > 5 THEN 'invalid rating' END AS reason
    FROM t)
SELECT seq, reason IS NULL AS accepted,
       CASE WHEN reason IS NULL THEN (SELECT max(review_id) FROM reviews) + seq END AS review_id,
       reason
FROM j
