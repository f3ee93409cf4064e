-- Months with at least one dated event.
SELECT DISTINCT CAST(date_trunc('month', created) AS DATE) AS month
FROM query_events
WHERE created IS NOT NULL
