-- The fifteen declared source checks.
WITH r AS (
    SELECT 'users' AS table_name, 'id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM users
    UNION ALL SELECT 'users', 'created', 'not_null', count(*) FILTER (WHERE created IS NULL) FROM users
    UNION ALL SELECT 'query_events', 'created', 'not_null', count(*) FILTER (WHERE created IS NULL) FROM query_events
    UNION ALL SELECT 'query_events', 'firm_id', 'not_null', count(*) FILTER (WHERE firm_id IS NULL) FROM query_events
    UNION ALL SELECT 'query_events', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM query_events
    UNION ALL SELECT 'query_events', 'event_type', 'not_null', count(*) FILTER (WHERE event_type IS NULL) FROM query_events
    UNION ALL SELECT 'query_events', 'num_docs', 'not_null', count(*) FILTER (WHERE num_docs IS NULL) FROM query_events
    UNION ALL SELECT 'firms', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM firms
    UNION ALL SELECT 'firms', 'created', 'not_null', count(*) FILTER (WHERE created IS NULL) FROM firms
    UNION ALL SELECT 'firms', 'firm_size', 'not_null', count(*) FILTER (WHERE firm_size IS NULL) FROM firms
    UNION ALL SELECT 'firms', 'arr_in_thousands', 'not_null', count(*) FILTER (WHERE arr_in_thousands IS NULL) FROM firms
    UNION ALL SELECT 'users', 'id', 'unique', count(*) FROM (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'firms', 'id', 'unique', count(*) FROM (SELECT id FROM firms WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'query_events', 'firm_id', 'relationships', count(*) FROM query_events e
        WHERE e.firm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM firms f WHERE f.id = e.firm_id)
    UNION ALL SELECT 'query_events', 'user_id', 'relationships', count(*) FROM query_events e
        WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = e.user_id)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
