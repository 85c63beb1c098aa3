-- Reviews with a non-NULL rating outside 1 to 5.
SELECT DISTINCT review_id, rating FROM reviews
WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
