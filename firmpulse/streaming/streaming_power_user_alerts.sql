WITH e AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(date_trunc('month', created) AS DATE) AS month, CAST(created AS DATE) AS d
    FROM query_events WHERE created IS NOT NULL AND user_id IN (SELECT id FROM users WHERE id IS NOT NULL)
)
SELECT user_id, month, CAST(count(*) AS BIGINT) AS cnt_total_queries, CAST(count(DISTINCT d) AS BIGINT) AS cnt_active_days_in_month
FROM e GROUP BY user_id, month
HAVING count(*) >= 40 AND count(DISTINCT d) >= 13
