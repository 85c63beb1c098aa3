-- Outcome of each product delete, in seq order; products with reviews are refused.
WITH t AS (SELECT seq, CASE WHEN regexp_matches(trim(product_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(product_id, ' ') AS BIGINT) END AS pid FROM product_deletes),
f AS (
    SELECT t.*, EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.pid) AS ex,
           EXISTS (SELECT 1 FROM reviews r WHERE r.reviews_product_id = t.pid) AS rv
    FROM t),
firsts AS (SELECT pid, min(seq) AS s0 FROM f WHERE ex AND NOT rv GROUP BY pid)
SELECT f.seq, f.pid AS product_id,
       CASE WHEN f.pid IS NULL THEN 'invalid_id' WHEN NOT f.ex THEN 'not_found'
            WHEN f.rv THEN 'has_reviews' WHEN f.seq = firsts.s0 THEN 'deleted'
            ELSE 'not_found' END AS outcome
FROM f LEFT JOIN firsts ON f.pid = firsts.pid
