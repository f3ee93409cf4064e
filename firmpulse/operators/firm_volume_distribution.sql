-- with: firm_months
SELECT firm_id, latest_complete_month, num_no_query_volume_users, num_low_query_volume_users,
       num_moderate_query_volume_users, num_high_query_volume_users, num_very_high_query_volume_users
FROM (SELECT * FROM firm_months WHERE latest_complete_month < DATE '2024-06-01' QUALIFY latest_complete_month = max(latest_complete_month) OVER (PARTITION BY firm_id))
