-- with: firm_cohorts, user_engagement
WITH c AS (SELECT DISTINCT firm_id, cohort_month FROM firm_cohorts WHERE firm_id IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT firm_id) AS cohort_size FROM c GROUP BY cohort_month),
fm AS (
    SELECT firm_id, month, max(CASE WHEN cnt_total_queries > 0 THEN 1 ELSE 0 END) AS active
    FROM user_engagement WHERE firm_id IS NOT NULL GROUP BY firm_id, month
),
cells AS (
    SELECT c.cohort_month, fm.month AS activity_month,
           count(DISTINCT CASE WHEN fm.active = 1 THEN c.firm_id END) AS active_firms
    FROM c JOIN fm ON fm.firm_id = c.firm_id AND fm.month >= c.cohort_month
    GROUP BY c.cohort_month, fm.month
)
SELECT cells.cohort_month, cells.activity_month,
       CAST((year(cells.activity_month) - year(cells.cohort_month)) * 12 + month(cells.activity_month) - month(cells.cohort_month) AS BIGINT) AS cohort_age_months,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(cells.active_firms AS BIGINT) AS active_firms,
       CAST((20000 * cells.active_firms + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10000 AS retention_rate
FROM cells JOIN sizes s ON s.cohort_month = cells.cohort_month
ORDER BY cells.cohort_month, cells.activity_month
