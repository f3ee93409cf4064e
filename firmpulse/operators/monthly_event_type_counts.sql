-- with: events_with_firm
SELECT user_id, firm_id, month,
       CAST(count(*) FILTER (WHERE event_type = 'ASSISTANT') AS BIGINT) AS cnt_assistant_queries,
       CAST(count(*) FILTER (WHERE event_type = 'VAULT') AS BIGINT) AS cnt_vault_queries,
       CAST(count(*) FILTER (WHERE event_type = 'WORKFLOW') AS BIGINT) AS cnt_workflow_queries
FROM events_with_firm
WHERE month IS NOT NULL
GROUP BY user_id, firm_id, month
