-- with: stg_users
-- One firm per distinct user: the firm of the latest granted seat, ties to the greatest firm id as text.
WITH u AS (SELECT DISTINCT user_id FROM stg_users WHERE user_id IS NOT NULL),
ranked AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(firm_id AS VARCHAR) AS firm_id,
           row_number() OVER (PARTITION BY user_id ORDER BY assigned_at DESC, CAST(firm_id AS VARCHAR) DESC) AS rn
    FROM seat_roster
)
SELECT u.user_id, r.firm_id
FROM u LEFT JOIN ranked r ON r.user_id = u.user_id AND r.rn = 1
