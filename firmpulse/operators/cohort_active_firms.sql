-- with: post_signup_activity
SELECT cohort_month, activity_month,
       CAST(count(DISTINCT CASE WHEN active_firms_in_month >= 1 THEN firm_id END) AS BIGINT) AS active_firms
FROM post_signup_activity WHERE activity_month IS NOT NULL
GROUP BY cohort_month, activity_month
