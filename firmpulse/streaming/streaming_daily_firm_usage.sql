SELECT CAST(firm_id AS VARCHAR) AS firm_id, CAST(created AS DATE) AS activity_date,
       CAST(count(*) AS BIGINT) AS queries, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM query_events WHERE created IS NOT NULL AND firm_id IS NOT NULL
GROUP BY 1, 2
