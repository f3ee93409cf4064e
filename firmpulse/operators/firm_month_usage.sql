-- with: user_engagement
SELECT firm_id, month,
       CAST(count(*) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE cnt_total_queries > 0) AS BIGINT) AS n_active_users,
       CAST(sum(cnt_total_queries) AS BIGINT) AS cnt_total_queries,
       CAST(sum(sum_docs) AS BIGINT) AS sum_docs,
       CAST(sum(cnt_assistant_queries) AS BIGINT) AS cnt_assistant_queries,
       CAST(sum(cnt_vault_queries) AS BIGINT) AS cnt_vault_queries,
       CAST(sum(cnt_workflow_queries) AS BIGINT) AS cnt_workflow_queries
FROM user_engagement WHERE firm_id IS NOT NULL GROUP BY firm_id, month
