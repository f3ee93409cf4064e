-- Event rows whose non-NULL user id matches no user.
SELECT e.* FROM query_events e
WHERE e.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = e.user_id)
