WITH texts AS (
    SELECT DISTINCT review_id, user_id, reviews_product_id,
           trim(regexp_replace(lower(review_message), '[ \t\n\r]+', ' ', 'g')) AS text
    FROM reviews
    WHERE review_message IS NOT NULL
)
SELECT copy.review_id, copy.user_id, copy.reviews_product_id,
       min(source.review_id) AS source_review_id, arg_min(source.user_id, source.review_id) AS source_user_id
FROM texts AS copy JOIN texts AS source
  ON copy.text = source.text AND source.review_id < copy.review_id AND source.user_id <> copy.user_id
WHERE copy.text <> ''
GROUP BY copy.review_id, copy.user_id, copy.reviews_product_id
