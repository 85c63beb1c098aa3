-- Busy weeks of a product, chained into bursts where their ends are under seven days apart.
WITH r AS (SELECT DISTINCT review_id, reviews_product_id AS p, rating, created_at AS t FROM reviews),
c AS (SELECT p, t,
             count(*) OVER (PARTITION BY p ORDER BY t RANGE BETWEEN INTERVAL '604799.999999 seconds' PRECEDING AND CURRENT ROW) AS week,
             count(*) OVER (PARTITION BY p ORDER BY t RANGE BETWEEN INTERVAL '7862399.999999 seconds' PRECEDING AND INTERVAL '604800 seconds' PRECEDING) AS earlier
      FROM r),
busy AS (SELECT DISTINCT p, t FROM c WHERE week >= 4 AND week >= 5 * earlier / 12.0),
marked AS (SELECT p, t, CASE WHEN t - INTERVAL '604800 seconds' < lag(t) OVER (PARTITION BY p ORDER BY t) THEN 0 ELSE 1 END AS starts FROM busy),
numbered AS (SELECT p, t, sum(starts) OVER (PARTITION BY p ORDER BY t) AS burst FROM marked),
bursts AS (SELECT p, burst, min(t) - INTERVAL '604800 seconds' AS after, max(t) AS until FROM numbered GROUP BY p, burst)
SELECT r.p AS reviews_product_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS review_count,
       CAST((CAST(sum(rating) AS BIGINT) * 10 // nullif(count(rating), 0)) / 10.0 AS DECIMAL(3,1)) AS average_rating
FROM r JOIN bursts b ON r.p = b.p AND r.t > b.after AND r.t <= b.until
GROUP BY r.p, b.burst
