-- with: events_with_firm
SELECT user_id, firm_id, month,
       CAST(count(*) AS BIGINT) AS cnt_total_queries,
       CAST(count(DISTINCT created_date) AS BIGINT) AS cnt_active_days_in_month,
       min(created_date) AS first_active_date_in_month,
       max(created_date) AS last_active_date_in_month,
       avg(feedback_score) AS avg_feedback_score,
       CAST(sum(coalesce(num_docs, 0)) AS BIGINT) AS sum_docs
FROM events_with_firm
WHERE month IS NOT NULL
GROUP BY user_id, firm_id, month
