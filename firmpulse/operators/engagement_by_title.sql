-- with: user_engagement, stg_users
WITH t AS (SELECT DISTINCT user_id, title FROM stg_users WHERE user_id IS NOT NULL)
SELECT t.title, e.month,
       CAST(count(*) AS BIGINT) AS n_users,
       CAST(count(*) FILTER (WHERE e.cnt_total_queries > 0) AS BIGINT) AS n_active_users,
       CAST(sum(e.cnt_total_queries) AS BIGINT) AS cnt_total_queries,
       CAST(count(*) FILTER (WHERE e.cnt_active_days_in_month >= 13 AND e.cnt_total_queries >= 40) AS BIGINT) AS n_power_users
FROM user_engagement e JOIN t ON t.user_id = e.user_id
GROUP BY t.title, e.month
