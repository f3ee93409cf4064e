-- with: user_engagement
SELECT * FROM user_engagement WHERE cnt_active_days_in_month >= 9 AND cnt_total_queries >= 25
