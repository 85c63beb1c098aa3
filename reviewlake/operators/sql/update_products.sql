-- Products after their last accepted overwrite of name and description.
WITH t AS (
    SELECT seq, CASE WHEN regexp_matches(trim(product_id, ' '), '\A[+-]?[0-9]+\z') THEN TRY_CAST(trim(product_id, ' ') AS BIGINT) END AS pid, product_name, product_description
    FROM product_updates),
ok AS (SELECT * FROM t WHERE pid IS NOT NULL AND product_name IS NOT NULL
                         AND product_description IS NOT NULL
                         AND length(rtrim(product_name, ' ')) <= 150),
w AS (SELECT pid, product_name AS n, product_description AS d FROM (
          SELECT *, row_number() OVER (PARTITION BY pid ORDER BY seq DESC) AS k FROM ok)
      WHERE k = 1)
SELECT p.product_id, p.user_id, substring(w.n, 1, 150) AS product_name,
       w.d AS product_description, p.product_image, p.created_at
FROM products p JOIN w ON p.product_id = w.pid
