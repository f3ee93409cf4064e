-- with: firm_cohorts
SELECT cohort_month, CAST(count(DISTINCT firm_id) AS BIGINT) AS cohort_size
FROM firm_cohorts GROUP BY cohort_month
