-- with: user_month_spine, events_with_firm
WITH core AS (
    SELECT user_id, month,
           count(*) AS q,
           count(DISTINCT created_date) AS d
    FROM events_with_firm
    WHERE month IS NOT NULL AND event_type IN ('ASSISTANT', 'VAULT', 'WORKFLOW')
    GROUP BY user_id, month
), base AS (
    SELECT s.user_id, s.firm_id, s.month,
           CAST(coalesce(c.q, 0) AS BIGINT) AS cnt_core_queries,
           CAST(coalesce(c.d, 0) AS BIGINT) AS cnt_core_active_days
    FROM user_month_spine s LEFT JOIN core c ON c.user_id = s.user_id AND c.month = s.month
)
SELECT user_id, firm_id, month, cnt_core_queries, cnt_core_active_days,
       CASE WHEN cnt_core_active_days = 0 THEN 'inactive'
            WHEN cnt_core_active_days BETWEEN 1 AND 4 THEN 'rare'
            WHEN cnt_core_active_days BETWEEN 5 AND 8 THEN 'mild'
            WHEN cnt_core_active_days BETWEEN 9 AND 12 THEN 'frequent'
            ELSE 'very_frequent' END AS monthly_usage_days_level,
       CASE WHEN cnt_core_queries = 0 THEN 'none'
            WHEN cnt_core_queries BETWEEN 1 AND 9 THEN 'low'
            WHEN cnt_core_queries BETWEEN 10 AND 24 THEN 'moderate'
            WHEN cnt_core_queries BETWEEN 25 AND 39 THEN 'high'
            ELSE 'very_high' END AS monthly_query_volume_level
FROM base
