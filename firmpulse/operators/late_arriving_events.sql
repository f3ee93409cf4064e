WITH e AS (
    SELECT CAST(date_trunc('month', created) AS DATE) AS month, created, loaded_at,
           epoch_us(loaded_at) - epoch_us(created) AS delay_us
    FROM query_events WHERE created IS NOT NULL
), m AS (
    SELECT month,
           count(*) AS n_events,
           count(*) FILTER (WHERE loaded_at >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS n_late,
           max(CASE WHEN delay_us >= 0 THEN delay_us // 86400000000 ELSE -((-delay_us) // 86400000000) END) AS max_delay_days
    FROM e GROUP BY month
)
SELECT month, CAST(n_events AS BIGINT) AS n_events, CAST(n_late AS BIGINT) AS n_late,
       CAST(max_delay_days AS BIGINT) AS max_delay_days,
       CAST((20000 * n_late + n_events) // (2 * n_events) AS DOUBLE) / 10000 AS share_late
FROM m
