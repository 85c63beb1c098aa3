-- Each review once with its quarantine reasons in order.
WITH r AS (SELECT DISTINCT * FROM reviews),
f AS (
    SELECT r.review_id,
           list_filter([
               CASE WHEN r.rating IS NULL THEN 'rating_null' END,
               CASE WHEN r.rating < 1 OR r.rating > 5 THEN 'rating_range' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
                    THEN 'unknown_user' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM products p
                                     WHERE p.product_id = r.reviews_product_id)
                    THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
    FROM r)
SELECT review_id, len(reasons) > 0 AS quarantined, reasons FROM f
