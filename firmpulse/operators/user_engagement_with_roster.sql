-- with: user_engagement, user_firm_membership_from_roster
SELECT e.user_id, r.firm_id, e.month, e.cnt_total_queries, e.cnt_active_days_in_month, e.sum_docs,
       e.cnt_assistant_queries, e.cnt_vault_queries, e.cnt_workflow_queries, e.queries_per_active_day,
       e.monthly_usage_days_level, e.monthly_query_volume_level, e.first_active_date_in_month,
       e.last_active_date_in_month, e.avg_feedback_score
FROM user_engagement e JOIN user_firm_membership_from_roster r ON r.user_id = e.user_id
