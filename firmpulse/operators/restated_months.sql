-- Restatements after the cut 2024-06-01 00:00:00.
WITH e AS (
    SELECT CAST(date_trunc('month', created) AS DATE) AS month, user_id,
           loaded_at >= TIMESTAMP '2024-06-01 00:00:00' AS after_cut
    FROM query_events WHERE created IS NOT NULL
)
SELECT month,
       CAST(count(*) FILTER (WHERE NOT after_cut) AS BIGINT) AS rows_before_cut,
       CAST(count(*) FILTER (WHERE after_cut) AS BIGINT) AS rows_after_cut,
       CAST(count(DISTINCT user_id) FILTER (WHERE after_cut) AS BIGINT) AS n_users_affected
FROM e GROUP BY month
HAVING count(*) FILTER (WHERE after_cut) > 0 AND month < DATE '2024-06-01'
