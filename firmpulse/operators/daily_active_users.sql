SELECT CAST(created AS DATE) AS activity_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(*) AS BIGINT) AS queries
FROM query_events WHERE created IS NOT NULL GROUP BY 1
