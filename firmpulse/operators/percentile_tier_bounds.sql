-- with: user_engagement
WITH a AS (SELECT * FROM user_engagement WHERE cnt_total_queries > 0)
SELECT 'active_days' AS metric, CAST(count(*) AS BIGINT) AS n_user_months,
       quantile_cont(cnt_active_days_in_month, 0.25) AS p25,
       quantile_cont(cnt_active_days_in_month, 0.5) AS p50,
       quantile_cont(cnt_active_days_in_month, 0.75) AS p75
FROM a
UNION ALL
SELECT 'queries', CAST(count(*) AS BIGINT),
       quantile_cont(cnt_total_queries, 0.25), quantile_cont(cnt_total_queries, 0.5), quantile_cont(cnt_total_queries, 0.75)
FROM a
