-- with: user_engagement
SELECT user_id, month, cnt_active_days_in_month, monthly_usage_days_level FROM user_engagement
