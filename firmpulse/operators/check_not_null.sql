-- Event rows breaking the not-null rule on num_docs.
SELECT * FROM query_events WHERE num_docs IS NULL
