-- with: user_engagement, stg_users
WITH t AS (SELECT DISTINCT user_id, title FROM stg_users WHERE user_id IS NOT NULL),
a AS (SELECT t.title, e.* FROM user_engagement e JOIN t ON t.user_id = e.user_id WHERE e.cnt_total_queries > 0)
SELECT title, 'active_days' AS metric, CAST(count(*) AS BIGINT) AS n_user_months,
       quantile_cont(cnt_active_days_in_month, 0.25) AS p25,
       quantile_cont(cnt_active_days_in_month, 0.5) AS p50,
       quantile_cont(cnt_active_days_in_month, 0.75) AS p75
FROM a GROUP BY title
UNION ALL
SELECT title, 'queries', CAST(count(*) AS BIGINT),
       quantile_cont(cnt_total_queries, 0.25), quantile_cont(cnt_total_queries, 0.5), quantile_cont(cnt_total_queries, 0.75)
FROM a GROUP BY title
