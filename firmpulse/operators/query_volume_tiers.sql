-- with: user_engagement
SELECT user_id, month, cnt_total_queries, monthly_query_volume_level FROM user_engagement
