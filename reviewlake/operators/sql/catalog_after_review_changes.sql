-- The catalog recomputed from reviews after deletes, overwrites and inserts.
WITH r AS (SELECT DISTINCT * FROM reviews),
del AS (SELECT DISTINCT CASE WHEN regexp_matches(trim(review_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(review_id, ' ') AS BIGINT) END AS id FROM review_deletes),
kept AS (SELECT * FROM r WHERE review_id NOT IN (SELECT id FROM del WHERE id IS NOT NULL)),
u AS (SELECT seq, CASE WHEN regexp_matches(trim(review_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(review_id, ' ') AS BIGINT) END AS rid, CASE WHEN regexp_matches(trim(rating, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rt FROM review_updates),
w AS (SELECT rid, rt FROM (
          SELECT *, row_number() OVER (PARTITION BY rid ORDER BY seq DESC) AS k
          FROM u WHERE rid IS NOT NULL AND rt BETWEEN 1 AND 5) WHERE k = 1),
applied AS (
    SELECT k.reviews_product_id, CASE WHEN w.rid IS NOT NULL THEN w.rt ELSE k.rating END AS rating
    FROM kept k LEFT JOIN w ON k.review_id = w.rid),
n AS (
    SELECT CASE WHEN regexp_matches(trim(reviews_product_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(reviews_product_id, ' ') AS BIGINT) END AS pid,
           CASE WHEN regexp_matches(user_id, '\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z') THEN lower(user_id) END AS uid,
           CASE WHEN regexp_matches(trim(rating, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rt
    FROM review_requests),
added AS (
    SELECT pid AS reviews_product_id, rt AS rating FROM n
    WHERE rt BETWEEN 1 AND 5
      AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = n.pid)
      AND EXISTS (SELECT 1 FROM users x WHERE x.user_id = n.uid)),
everything AS (SELECT * FROM applied UNION ALL SELECT * FROM added),
s AS (
    SELECT reviews_product_id, count(*) AS count,
           CAST((sum(rating) * 10) // nullif(count(rating), 0) AS BIGINT) * 0.1 AS a
    FROM everything GROUP BY reviews_product_id)
SELECT p.product_id, p.user_id, p.product_name, p.product_description, p.product_image,
       p.created_at, s.reviews_product_id, s.count, CAST(s.a AS DECIMAL(3,1)) AS average_rating
FROM products p LEFT JOIN s ON p.product_id = s.reviews_product_id
