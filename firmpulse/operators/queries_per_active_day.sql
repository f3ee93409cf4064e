-- with: user_engagement
SELECT user_id, month, cnt_total_queries, cnt_active_days_in_month, queries_per_active_day FROM user_engagement
