-- with: stg_events
SELECT user_id, CAST(date_trunc('month', created) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS cnt_total_queries,
       CAST(count(DISTINCT CAST(created AS DATE)) AS BIGINT) AS cnt_active_days_in_month,
       CAST(sum(coalesce(num_docs, 0)) AS BIGINT) AS sum_docs,
       CAST(count(*) FILTER (WHERE event_type = 'ASSISTANT') AS BIGINT) AS cnt_assistant_queries,
       CAST(count(*) FILTER (WHERE event_type = 'VAULT') AS BIGINT) AS cnt_vault_queries,
       CAST(count(*) FILTER (WHERE event_type = 'WORKFLOW') AS BIGINT) AS cnt_workflow_queries,
       min(CAST(created AS DATE)) AS first_active_date_in_month,
       max(CAST(created AS DATE)) AS last_active_date_in_month,
       avg(feedback_score) AS avg_feedback_score
FROM stg_events WHERE created IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
