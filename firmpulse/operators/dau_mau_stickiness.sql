WITH e AS (
    SELECT user_id, CAST(created AS DATE) AS d, CAST(date_trunc('month', created) AS DATE) AS month
    FROM query_events WHERE created IS NOT NULL AND user_id IS NOT NULL
), daily AS (
    SELECT month, d, count(DISTINCT user_id) AS dau FROM e GROUP BY month, d
), monthly AS (
    SELECT month, count(DISTINCT user_id) AS mau FROM e GROUP BY month
)
SELECT m.month, CAST(m.mau AS BIGINT) AS mau, avg(daily.dau) AS avg_dau, avg(daily.dau) / m.mau AS stickiness
FROM monthly m JOIN daily ON daily.month = m.month GROUP BY m.month, m.mau
