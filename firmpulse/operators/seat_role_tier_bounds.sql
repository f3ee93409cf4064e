-- with: user_engagement
WITH r AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, seat_role,
           row_number() OVER (PARTITION BY user_id ORDER BY assigned_at DESC, CAST(firm_id AS VARCHAR) DESC, seat_role DESC NULLS LAST) AS place
    FROM seat_roster
), t AS (SELECT user_id, lower(trim(seat_role, ' ')) AS seat_role FROM r WHERE place = 1),
a AS (SELECT t.seat_role, e.* FROM user_engagement e JOIN t ON t.user_id = e.user_id WHERE e.cnt_total_queries > 0)
SELECT seat_role, 'active_days' AS metric, CAST(count(*) AS BIGINT) AS n_user_months,
       quantile_cont(cnt_active_days_in_month, 0.25) AS p25,
       quantile_cont(cnt_active_days_in_month, 0.5) AS p50,
       quantile_cont(cnt_active_days_in_month, 0.75) AS p75
FROM a GROUP BY seat_role
UNION ALL
SELECT seat_role, 'queries', CAST(count(*) AS BIGINT),
       quantile_cont(cnt_total_queries, 0.25), quantile_cont(cnt_total_queries, 0.5), quantile_cont(cnt_total_queries, 0.75)
FROM a GROUP BY seat_role
