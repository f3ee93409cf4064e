-- with: stg_events
SELECT created, firm_id, user_id, event_type, num_docs, feedback_score, CAST(count(*) AS BIGINT) AS n_rows
FROM stg_events
GROUP BY created, firm_id, user_id, event_type, num_docs, feedback_score
