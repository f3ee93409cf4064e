-- with: user_engagement
WITH t AS (
    SELECT monthly_usage_days_level AS from_level,
           lead(monthly_usage_days_level) OVER (PARTITION BY user_id ORDER BY month) AS to_level
    FROM user_engagement
)
SELECT from_level, to_level, CAST(count(*) AS BIGINT) AS n_transitions
FROM t WHERE to_level IS NOT NULL GROUP BY 1, 2
