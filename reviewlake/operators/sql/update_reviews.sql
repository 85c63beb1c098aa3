-- Reviews after their last accepted overwrite, each once.
WITH t AS (
    SELECT seq, CASE WHEN regexp_matches(trim(review_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(review_id, ' ') AS BIGINT) END AS rid, CASE WHEN regexp_matches(trim(rating, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rt, review_message
    FROM review_updates),
ok AS (SELECT * FROM t WHERE rid IS NOT NULL AND rt BETWEEN 1 AND 5),
w AS (SELECT rid, review_message AS msg, rt FROM (
          SELECT *, row_number() OVER (PARTITION BY rid ORDER BY seq DESC) AS k FROM ok)
      WHERE k = 1)
SELECT DISTINCT r.review_id, r.user_id, r.reviews_product_id, w.msg AS review_message,
       w.rt AS rating, r.created_at
FROM reviews r JOIN w ON r.review_id = w.rid
