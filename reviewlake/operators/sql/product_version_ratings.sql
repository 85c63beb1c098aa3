-- Each version of a product with the reviews posted while it was shown.
WITH u AS (
    SELECT seq, CASE WHEN regexp_matches(trim(product_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(product_id, ' ') AS BIGINT) END AS pid, product_name, product_description
    FROM product_updates
    WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND length(rtrim(product_name, ' ')) <= 150),
v AS (
    SELECT product_id, 0 AS version, 0 AS since, product_name, product_description FROM products
    UNION ALL
    SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY seq), seq, substring(product_name, 1, 150), product_description
    FROM u WHERE pid IN (SELECT product_id FROM products)),
t AS (
    SELECT seq, CASE WHEN regexp_matches(trim(reviews_product_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(reviews_product_id, ' ') AS BIGINT) END AS pid,
           CASE WHEN regexp_matches(user_id, '\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z') THEN lower(user_id) END AS uid,
           CASE WHEN regexp_matches(trim(rating, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rating
    FROM review_requests),
r AS (
    SELECT pid, (SELECT max(version) FROM v WHERE v.product_id = t.pid AND v.since < t.seq) AS version, rating
    FROM t WHERE rating BETWEEN 1 AND 5 AND pid IN (SELECT product_id FROM products) AND uid IN (SELECT user_id FROM users)
    UNION ALL
    SELECT reviews_product_id, 0, rating FROM (SELECT DISTINCT review_id, reviews_product_id, rating FROM reviews)),
s AS (SELECT pid, version, count(*) AS n, CAST(sum(rating) AS BIGINT) AS total, count(rating) AS rated FROM r GROUP BY ALL)
SELECT v.product_id, CAST(v.version AS INTEGER) AS version, product_name, product_description, n AS review_count,
       CAST((total * 10 // nullif(rated, 0)) / 10.0 AS DECIMAL(3,1)) AS average_rating
FROM v LEFT JOIN s ON s.pid = v.product_id AND s.version = v.version
