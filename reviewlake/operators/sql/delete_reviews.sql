-- Stored reviews named by a valid delete, each once.
WITH ids AS (SELECT DISTINCT CASE WHEN regexp_matches(trim(review_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(review_id, ' ') AS BIGINT) END AS id FROM review_deletes)
SELECT DISTINCT review_id, user_id, reviews_product_id, review_message, rating, created_at
FROM reviews WHERE review_id IN (SELECT id FROM ids WHERE id IS NOT NULL)
