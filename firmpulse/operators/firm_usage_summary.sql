-- with: firm_profile, firm_lifetime_usage, firm_months
SELECT p.firm_id, p.firm_size, p.arr_in_thousands_usd, p.created_date, p.tenure_months,
       l.cnt_users, l.cnt_queries, l.cnt_assistant_queries, l.cnt_vault_queries, l.cnt_workflow_queries,
       l.avg_queries_per_user,
       s.latest_complete_month, s.cnt_total_queries_latest, s.cnt_assistant_queries_latest,
       s.cnt_vault_queries_latest, s.cnt_workflow_queries_latest, s.cnt_docs_uploaded_latest,
       s.cnt_active_users_latest_month, s.cnt_total_users_latest_month, s.queries_per_active_user_latest_month,
       s.num_inactive_usage_users, s.num_rare_usage_users, s.num_mild_usage_users,
       s.num_frequent_usage_users, s.num_very_frequent_usage_users,
       s.num_no_query_volume_users, s.num_low_query_volume_users, s.num_moderate_query_volume_users,
       s.num_high_query_volume_users, s.num_very_high_query_volume_users
FROM firm_profile p
LEFT JOIN firm_lifetime_usage l ON l.firm_id = p.firm_id
LEFT JOIN (SELECT * FROM firm_months WHERE latest_complete_month < DATE '2024-06-01' QUALIFY latest_complete_month = max(latest_complete_month) OVER (PARTITION BY firm_id)) s ON s.firm_id = p.firm_id
