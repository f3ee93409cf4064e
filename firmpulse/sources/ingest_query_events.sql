SELECT created, CAST(firm_id AS VARCHAR) AS firm_id, CAST(user_id AS VARCHAR) AS user_id, upper(event_type) AS event_type,
       num_docs, feedback_score, loaded_at, CAST(date_trunc('month', created) AS DATE) AS month
FROM query_events
WHERE created IS NOT NULL AND firm_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND num_docs IS NOT NULL
