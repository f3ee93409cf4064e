-- with: user_firm_membership
-- Dense user-by-month panel: one aggregate over each user's events of a month, levels looked up by their lower bounds.
WITH day_levels(least, level) AS (
    VALUES (0, 'inactive'), (1, 'rare'), (5, 'mild'), (9, 'frequent'), (13, 'very_frequent')
), query_levels(least, level) AS (
    VALUES (0, 'none'), (1, 'low'), (10, 'moderate'), (25, 'high'), (40, 'very_high')
), dated AS (
    SELECT CAST(user_id AS VARCHAR) AS owner, CAST(created AS DATE) AS day,
           CAST(date_trunc('month', created) AS DATE) AS month,
           upper(event_type) AS kind, num_docs, feedback_score
    FROM query_events
    WHERE created IS NOT NULL
), counted AS (
    SELECT p.user_id, p.firm_id, m.month,
           count(d.day) AS queries,
           count(DISTINCT d.day) AS days,
           sum(d.num_docs) AS docs,
           count(*) FILTER (WHERE d.kind = 'ASSISTANT') AS assistant,
           count(*) FILTER (WHERE d.kind = 'VAULT') AS vault,
           count(*) FILTER (WHERE d.kind = 'WORKFLOW') AS workflow,
           min(d.day) AS first_day, max(d.day) AS last_day, avg(d.feedback_score) AS feedback
    FROM user_firm_membership p
    CROSS JOIN (SELECT DISTINCT month FROM dated) m
    LEFT JOIN dated d ON d.owner = p.user_id AND d.month = m.month
    GROUP BY p.user_id, p.firm_id, m.month
)
SELECT c.user_id, c.firm_id, c.month,
       c.queries AS cnt_total_queries,
       c.days AS cnt_active_days_in_month,
       CAST(ifnull(c.docs, 0) AS BIGINT) AS sum_docs,
       c.assistant AS cnt_assistant_queries,
       c.vault AS cnt_vault_queries,
       c.workflow AS cnt_workflow_queries,
       CAST((2000 * c.queries + c.days) // (2 * nullif(c.days, 0)) AS DOUBLE) / 1000 AS queries_per_active_day,
       dl.level AS monthly_usage_days_level,
       ql.level AS monthly_query_volume_level,
       c.first_day AS first_active_date_in_month,
       c.last_day AS last_active_date_in_month,
       c.feedback AS avg_feedback_score
FROM counted c
ASOF JOIN day_levels dl ON c.days >= dl.least
ASOF JOIN query_levels ql ON c.queries >= ql.least
