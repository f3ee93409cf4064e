-- Standardised events: ids as text, event type upper-cased and not trimmed.
SELECT created,
       CAST(firm_id AS VARCHAR) AS firm_id,
       CAST(user_id AS VARCHAR) AS user_id,
       upper(event_type) AS event_type,
       num_docs,
       feedback_score
FROM query_events
