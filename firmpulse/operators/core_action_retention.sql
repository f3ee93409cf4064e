-- with: user_engagement
WITH m AS (SELECT month, row_number() OVER (ORDER BY month) AS place FROM (SELECT DISTINCT month FROM user_engagement)),
a AS (SELECT u.*, m.place FROM user_engagement u JOIN m ON m.month = u.month),
f AS (
    SELECT user_id, min(place) AS first_place,
           arg_min(cnt_assistant_queries, place) AS assistant, arg_min(cnt_vault_queries, place) AS vault, arg_min(cnt_workflow_queries, place) AS workflow
    FROM a WHERE cnt_total_queries > 0 GROUP BY user_id
), t AS (
    SELECT user_id, first_place, 'ASSISTANT' AS event_type, assistant > 0 AS used FROM f
    UNION ALL SELECT user_id, first_place, 'VAULT', vault > 0 FROM f
    UNION ALL SELECT user_id, first_place, 'WORKFLOW', workflow > 0 FROM f
), c AS (
    SELECT t.event_type, t.used, a.place - t.first_place AS later, count(*) AS n, count(*) FILTER (WHERE a.cnt_total_queries > 0) AS k
    FROM t JOIN a ON a.user_id = t.user_id AND a.place > t.first_place GROUP BY ALL
)
SELECT event_type, used AS used_in_first_month, later AS months_later, n AS n_users, k AS active_users,
       CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 10000 AS retention_rate
FROM c
