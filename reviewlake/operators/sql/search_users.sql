-- Accounts whose lower-cased 'first last' name starts with 'a', ignoring case.
SELECT user_id, first_name, last_name, display_picture
FROM users
WHERE regexp_matches(lower(first_name) || ' ' || lower(last_name), '(?is)^a.*')
