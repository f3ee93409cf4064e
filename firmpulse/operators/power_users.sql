-- with: user_engagement
SELECT * FROM user_engagement WHERE cnt_active_days_in_month >= 13 AND cnt_total_queries >= 40
