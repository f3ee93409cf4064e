-- Every path is grown type by type from each user's first uses.
WITH RECURSIVE adopted AS (
    SELECT user_id, upper(event_type) AS event_type, min(created) AS at_time FROM query_events
    WHERE created IS NOT NULL AND event_type IS NOT NULL AND user_id IN (SELECT id FROM users)
    GROUP BY user_id, upper(event_type)
), walk AS (
    SELECT user_id, [event_type] AS path, at_time FROM adopted
    UNION ALL
    SELECT w.user_id, list_append(w.path, a.event_type), a.at_time FROM walk w JOIN adopted a ON a.user_id = w.user_id AND a.at_time > w.at_time
), n AS (SELECT count(DISTINCT user_id) AS users FROM adopted)
SELECT path, CAST(len(path) AS INTEGER) AS n_types, count(*) AS n_users,
       CAST((20000 * count(*) + any_value(users)) // (2 * any_value(users)) AS DOUBLE) / 10000 AS support
FROM walk, n GROUP BY path HAVING 20 * count(*) >= any_value(users)
