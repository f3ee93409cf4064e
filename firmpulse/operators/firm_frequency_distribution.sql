-- with: firm_months
SELECT firm_id, latest_complete_month, num_inactive_usage_users, num_rare_usage_users,
       num_mild_usage_users, num_frequent_usage_users, num_very_frequent_usage_users
FROM (SELECT * FROM firm_months WHERE latest_complete_month < DATE '2024-06-01' QUALIFY latest_complete_month = max(latest_complete_month) OVER (PARTITION BY firm_id))
