-- with: stg_users, user_engagement, observed_months
WITH c AS (
    SELECT user_id, CAST(date_trunc('month', min(created_date)) AS DATE) AS cohort_month
    FROM stg_users WHERE user_id IS NOT NULL AND created_date IS NOT NULL GROUP BY user_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
cells AS (
    SELECT s.cohort_month, o.month AS activity_month, s.cohort_size
    FROM sizes s JOIN observed_months o ON o.month >= s.cohort_month
),
act AS (
    SELECT c.cohort_month, e.month AS activity_month, count(DISTINCT e.user_id) AS active_users
    FROM user_engagement e JOIN c ON c.user_id = e.user_id
    WHERE e.cnt_total_queries > 0 GROUP BY c.cohort_month, e.month
)
SELECT cells.cohort_month, cells.activity_month,
       CAST((year(cells.activity_month) - year(cells.cohort_month)) * 12 + month(cells.activity_month) - month(cells.cohort_month) AS BIGINT) AS cohort_age_months,
       CAST(cells.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(act.active_users, 0) AS BIGINT) AS active_users,
       CAST((20000 * coalesce(act.active_users, 0) + cells.cohort_size) // (2 * cells.cohort_size) AS DOUBLE) / 10000 AS retention_rate
FROM cells LEFT JOIN act ON act.cohort_month = cells.cohort_month AND act.activity_month = cells.activity_month
