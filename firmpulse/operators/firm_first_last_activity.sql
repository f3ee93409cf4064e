-- with: firm_monthly_activity
SELECT firm_id, min(activity_month) AS first_active_month, max(activity_month) AS last_active_month,
       CAST(count(*) AS BIGINT) AS n_active_months
FROM firm_monthly_activity WHERE firm_id IS NOT NULL AND active_firms_in_month = 1
GROUP BY firm_id
