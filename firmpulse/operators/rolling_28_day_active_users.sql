-- Brute force: every active date against every user-day in the 28 days ending on it.
WITH ud AS (
    SELECT DISTINCT user_id, CAST(created AS DATE) AS d FROM query_events
    WHERE created IS NOT NULL AND user_id IS NOT NULL
), dates AS (SELECT DISTINCT d FROM ud)
SELECT dates.d AS activity_date, CAST(count(DISTINCT ud.user_id) AS BIGINT) AS active_users_28d
FROM dates JOIN ud ON ud.d BETWEEN dates.d - INTERVAL 27 DAY AND dates.d
GROUP BY dates.d
