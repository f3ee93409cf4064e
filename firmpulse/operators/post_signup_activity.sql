-- with: firm_cohorts, firm_monthly_activity
SELECT c.firm_id, c.cohort_month, a.activity_month, a.active_firms_in_month, a.total_queries_in_month
FROM firm_cohorts c
LEFT JOIN firm_monthly_activity a ON a.firm_id = c.firm_id AND a.activity_month >= c.cohort_month
