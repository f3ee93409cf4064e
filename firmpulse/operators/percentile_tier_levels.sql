-- with: user_engagement, percentile_tier_bounds
WITH d AS (SELECT * FROM percentile_tier_bounds WHERE metric = 'active_days'),
q AS (SELECT * FROM percentile_tier_bounds WHERE metric = 'queries')
SELECT e.user_id, e.month,
       CASE WHEN e.cnt_active_days_in_month = 0 THEN 'idle'
            WHEN e.cnt_active_days_in_month <= d.p25 THEN 'q1'
            WHEN e.cnt_active_days_in_month <= d.p50 THEN 'q2'
            WHEN e.cnt_active_days_in_month <= d.p75 THEN 'q3' ELSE 'q4' END AS days_level,
       CASE WHEN e.cnt_total_queries = 0 THEN 'idle'
            WHEN e.cnt_total_queries <= q.p25 THEN 'q1'
            WHEN e.cnt_total_queries <= q.p50 THEN 'q2'
            WHEN e.cnt_total_queries <= q.p75 THEN 'q3' ELSE 'q4' END AS volume_level
FROM user_engagement e, d, q
