SELECT DISTINCT * FROM query_events
