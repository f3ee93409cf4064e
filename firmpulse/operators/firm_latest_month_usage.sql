-- with: firm_months
SELECT firm_id, latest_complete_month, cnt_total_queries_latest, cnt_assistant_queries_latest,
       cnt_vault_queries_latest, cnt_workflow_queries_latest, cnt_docs_uploaded_latest,
       cnt_active_users_latest_month, cnt_total_users_latest_month, queries_per_active_user_latest_month
FROM (SELECT * FROM firm_months WHERE latest_complete_month < DATE '2024-06-01' QUALIFY latest_complete_month = max(latest_complete_month) OVER (PARTITION BY firm_id))
