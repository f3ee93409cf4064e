-- with: user_firm_membership, stg_events
SELECT m.user_id, CAST((SELECT count(*) FROM stg_events e WHERE e.user_id = m.user_id) AS BIGINT) AS cnt_events
FROM user_firm_membership m WHERE m.firm_id IS NULL
