-- with: observed_months
WITH held AS (
    SELECT DISTINCT CAST(r.firm_id AS VARCHAR) AS firm_id, CAST(r.user_id AS VARCHAR) AS user_id, o.month
    FROM seat_roster r JOIN observed_months o
      ON r.assigned_at < CAST(o.month + INTERVAL 1 MONTH AS TIMESTAMP)
     AND (r.removed_at IS NULL OR r.removed_at >= CAST(o.month AS TIMESTAMP))
), act AS (
    SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, CAST(date_trunc('month', created) AS DATE) AS month
    FROM query_events WHERE created IS NOT NULL AND user_id IS NOT NULL
), t AS (
    SELECT h.firm_id, h.month, count(*) AS seats, count(act.user_id) AS active_seats
    FROM held h LEFT JOIN act ON act.user_id = h.user_id AND act.month = h.month
    GROUP BY h.firm_id, h.month
)
SELECT firm_id, month, CAST(seats AS BIGINT) AS seats, CAST(active_seats AS BIGINT) AS active_seats,
       CAST((20000 * active_seats + seats) // (2 * seats) AS DOUBLE) / 10000 AS utilization
FROM t
