-- Pairs of accounts with reviews of each other's products, counted in both directions.
WITH r AS (SELECT DISTINCT review_id, user_id, reviews_product_id, rating FROM reviews),
d AS (SELECT r.user_id AS a, p.user_id AS o, count(*) AS n, CAST(sum(rating) AS BIGINT) AS s, count(rating) AS k
      FROM r JOIN products p ON p.product_id = r.reviews_product_id WHERE r.user_id <> p.user_id GROUP BY ALL)
SELECT g.a AS user_id, g.o AS other_user_id,
       g.n AS given_count, CAST((g.s * 10 // nullif(g.k, 0)) / 10.0 AS DECIMAL(3,1)) AS given_average,
       b.n AS received_count, CAST((b.s * 10 // nullif(b.k, 0)) / 10.0 AS DECIMAL(3,1)) AS received_average
FROM d g JOIN d b ON g.a = b.o AND g.o = b.a WHERE g.a < g.o
