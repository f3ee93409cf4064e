-- with: stg_events, user_firm_membership
SELECT e.created, e.user_id, e.firm_id AS event_firm_id, m.firm_id AS credited_firm_id, e.event_type
FROM stg_events e JOIN user_firm_membership m ON m.user_id = e.user_id
WHERE e.created IS NOT NULL AND e.firm_id IS NOT NULL AND m.firm_id IS NOT NULL AND m.firm_id <> e.firm_id
