-- with: user_engagement
WITH f AS (
    SELECT CAST(firm_id AS VARCHAR) AS firm_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month
    FROM firm_contracts WHERE plan = 'paid' GROUP BY firm_id
), s AS (SELECT cohort_month, count(*) AS n FROM f GROUP BY cohort_month),
a AS (
    SELECT f.cohort_month, u.month, count(DISTINCT u.firm_id) FILTER (WHERE u.cnt_total_queries > 0) AS k
    FROM f JOIN user_engagement u ON u.firm_id = f.firm_id AND u.month >= f.cohort_month GROUP BY ALL
)
SELECT a.cohort_month, a.month AS activity_month, date_diff('month', a.cohort_month, a.month) AS cohort_age_months,
       s.n AS cohort_size, k AS active_firms, CAST((20000 * k + s.n) // (2 * s.n) AS DOUBLE) / 10000 AS retention_rate
FROM a JOIN s ON s.cohort_month = a.cohort_month
ORDER BY a.cohort_month, a.month
