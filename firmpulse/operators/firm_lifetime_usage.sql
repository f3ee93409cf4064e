-- with: user_engagement
WITH t AS (
    SELECT firm_id,
           count(DISTINCT user_id) AS cnt_users,
           sum(cnt_total_queries) AS cnt_queries,
           sum(cnt_assistant_queries) AS cnt_assistant_queries,
           sum(cnt_vault_queries) AS cnt_vault_queries,
           sum(cnt_workflow_queries) AS cnt_workflow_queries
    FROM user_engagement GROUP BY firm_id
)
SELECT firm_id,
       CAST(cnt_users AS BIGINT) AS cnt_users,
       CAST(cnt_queries AS BIGINT) AS cnt_queries,
       CAST(cnt_assistant_queries AS BIGINT) AS cnt_assistant_queries,
       CAST(cnt_vault_queries AS BIGINT) AS cnt_vault_queries,
       CAST(cnt_workflow_queries AS BIGINT) AS cnt_workflow_queries,
       CASE WHEN cnt_users > 0 THEN CAST((2000 * cnt_queries + cnt_users) // (2 * cnt_users) AS DOUBLE) / 1000 END AS avg_queries_per_user
FROM t
