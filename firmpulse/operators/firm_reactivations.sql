-- with: firm_monthly_activity, observed_months
WITH pos AS (SELECT month, row_number() OVER (ORDER BY month) AS p FROM observed_months),
act AS (
    SELECT a.firm_id, a.activity_month, pos.p
    FROM firm_monthly_activity a JOIN pos ON pos.month = a.activity_month
    WHERE a.firm_id IS NOT NULL AND a.active_firms_in_month = 1
),
lagged AS (
    SELECT firm_id, activity_month, p, lag(p) OVER (PARTITION BY firm_id ORDER BY activity_month) AS prev_p FROM act
)
SELECT firm_id, activity_month, CAST(p - prev_p - 1 AS BIGINT) AS inactive_months
FROM lagged WHERE prev_p IS NOT NULL AND p - prev_p > 1
