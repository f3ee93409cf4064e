-- with: stg_users, stg_events, user_firm_membership
WITH e AS (
    SELECT user_id, firm_id, created FROM stg_events
    WHERE created IS NOT NULL AND firm_id IS NOT NULL AND user_id IS NOT NULL
      AND user_id IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
), n AS (
    SELECT user_id, count(DISTINCT firm_id) AS n_firms FROM e GROUP BY user_id HAVING count(DISTINCT firm_id) >= 2
), f AS (
    SELECT user_id, firm_id, row_number() OVER (PARTITION BY user_id ORDER BY created ASC, firm_id DESC) AS rn FROM e
)
SELECT n.user_id, CAST(n.n_firms AS BIGINT) AS n_firms, f.firm_id AS first_firm_id, m.firm_id AS latest_firm_id
FROM n JOIN f ON f.user_id = n.user_id AND f.rn = 1
LEFT JOIN user_firm_membership m ON m.user_id = n.user_id
