-- with: user_engagement
SELECT firm_id, month AS activity_month,
       CAST(max(CASE WHEN firm_id IS NOT NULL AND cnt_total_queries > 0 THEN 1 ELSE 0 END) AS BIGINT) AS active_firms_in_month,
       CAST(sum(cnt_total_queries) AS BIGINT) AS total_queries_in_month
FROM user_engagement GROUP BY firm_id, month
