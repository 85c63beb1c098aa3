-- The first valid patch per user, applied where a blank patched field differs from the stored one.
WITH t AS (
    SELECT seq, CASE WHEN regexp_matches(user_id, '\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z') THEN lower(user_id) END AS uid,
           first_name AS pf, last_name AS pl, bio_description AS pb, display_picture AS pd,
           cover_photo AS pc
    FROM profile_patches),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq) AS k
                     FROM t WHERE uid IS NOT NULL) WHERE k = 1),
j AS (SELECT u.*, f.pf, f.pl, f.pb, f.pd, f.pc FROM users u JOIN f ON u.user_id = f.uid)
SELECT user_id, coalesce(pf, first_name) AS first_name, coalesce(pl, last_name) AS last_name,
       email, coalesce(pc, cover_photo) AS cover_photo,
       coalesce(pd, display_picture) AS display_picture,
       coalesce(pb, bio_description) AS bio_description
FROM j
WHERE (coalesce(pf, '') = '' AND pf IS DISTINCT FROM first_name)
       OR (coalesce(pl, '') = '' AND pl IS DISTINCT FROM last_name)
       OR (coalesce(pb, '') = '' AND pb IS DISTINCT FROM bio_description)
       OR (coalesce(pd, '') = '' AND pd IS DISTINCT FROM display_picture)
       OR (coalesce(pc, '') = '' AND pc IS DISTINCT FROM cover_photo)
