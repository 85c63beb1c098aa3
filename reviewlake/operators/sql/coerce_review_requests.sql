-- Review requests with product id, user id and rating typed.
WITH t AS (
    SELECT seq,
           CASE WHEN regexp_matches(trim(reviews_product_id, ' '), '\A[+-]?[0-9]+\z')
                THEN TRY_CAST(trim(reviews_product_id, ' ') AS BIGINT) END AS reviews_product_id,
           CASE WHEN regexp_matches(user_id, '\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z') THEN lower(user_id) END AS user_id,
           CASE WHEN regexp_matches(trim(rating, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rating,
           review_message
    FROM review_requests)
SELECT *, reviews_product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AS typed
FROM t
