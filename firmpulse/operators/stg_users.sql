-- Standardised users: id as text, creation date, title trimmed of U+0020 and lower-cased.
SELECT CAST(id AS VARCHAR) AS user_id,
       CAST(created AS DATE) AS created_date,
       lower(trim(title, ' ')) AS title
FROM users
