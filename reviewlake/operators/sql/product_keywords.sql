WITH once AS (
    SELECT DISTINCT review_id, reviews_product_id, review_message FROM reviews
), words AS (
    SELECT DISTINCT review_id, reviews_product_id, lower(unnest(regexp_extract_all(review_message, '\p{L}+'))) AS word
    FROM once
), counts AS (
    SELECT reviews_product_id, word, count(*) AS review_count FROM words GROUP BY ALL
), spread AS (
    SELECT word, count(*) AS products FROM counts GROUP BY word
), scored AS (
    SELECT reviews_product_id, word, review_count,
           round(review_count * ln((SELECT count(DISTINCT reviews_product_id) FROM counts) / products), 6) AS score
    FROM counts JOIN spread USING (word)
)
SELECT reviews_product_id,
       CAST(row_number() OVER (PARTITION BY reviews_product_id ORDER BY score DESC, word) AS INTEGER) AS position,
       word, review_count, score
FROM scored
QUALIFY position <= 10
