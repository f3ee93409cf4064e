-- with: stg_users, stg_events
-- One firm per distinct user: the firm of the latest dated event, ties to the greatest firm id as text.
WITH u AS (SELECT DISTINCT user_id FROM stg_users WHERE user_id IS NOT NULL),
ranked AS (
    SELECT user_id, firm_id,
           row_number() OVER (PARTITION BY user_id ORDER BY created DESC, firm_id DESC) AS rn
    FROM stg_events
    WHERE created IS NOT NULL AND firm_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT u.user_id, r.firm_id
FROM u LEFT JOIN ranked r ON r.user_id = u.user_id AND r.rn = 1
