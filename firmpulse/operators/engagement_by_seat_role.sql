-- with: user_engagement_with_roster
WITH r AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, lower(trim(seat_role, ' ')) AS seat_role,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY assigned_at DESC, CAST(firm_id AS VARCHAR) DESC,
                                       seat_role DESC NULLS LAST) AS rn
    FROM seat_roster
), t AS (
    SELECT r.seat_role, e.month,
           count(*) AS n_users,
           count(*) FILTER (WHERE e.cnt_total_queries > 0) AS n_active_users,
           sum(e.cnt_total_queries) AS q
    FROM user_engagement_with_roster e JOIN r ON r.user_id = e.user_id AND r.rn = 1
    GROUP BY r.seat_role, e.month
)
SELECT seat_role, month, CAST(n_users AS BIGINT) AS n_users, CAST(n_active_users AS BIGINT) AS n_active_users,
       CAST(q AS BIGINT) AS cnt_total_queries,
       CASE WHEN n_active_users > 0 THEN CAST((2000 * q + n_active_users) // (2 * n_active_users) AS DOUBLE) / 1000 END AS avg_queries_per_active_user
FROM t
