SELECT upper(event_type) AS event_type, CAST(date_trunc('month', created) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_queries,
       CAST(count(feedback_score) AS BIGINT) AS n_rated,
       avg(feedback_score) AS avg_feedback_score
FROM query_events WHERE created IS NOT NULL GROUP BY 1, 2
