-- Full raw event rows occurring more than once; NULLs group together.
SELECT created, firm_id, user_id, event_type, num_docs, feedback_score, loaded_at, CAST(count(*) AS BIGINT) AS n_copies
FROM query_events
GROUP BY created, firm_id, user_id, event_type, num_docs, feedback_score, loaded_at
HAVING count(*) > 1
