-- Per products row: reviews whose message is neither NULL nor ''.
WITH r AS (SELECT DISTINCT * FROM reviews),
w AS (SELECT reviews_product_id, count(*) AS n FROM r WHERE review_message <> ''
      GROUP BY reviews_product_id)
SELECT p.product_id, CAST(coalesce(w.n, 0) AS BIGINT) AS count
FROM products p LEFT JOIN w ON p.product_id = w.reviews_product_id
