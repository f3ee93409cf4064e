-- with: stg_firms
SELECT firm_id, CAST(date_trunc('month', created_date) AS DATE) AS cohort_month
FROM stg_firms WHERE created_date IS NOT NULL
