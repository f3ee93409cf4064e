-- with: stg_users, stg_firms, stg_events, source_quality_report, user_engagement, firm_usage_summary, cohort_retention, power_users
SELECT 'stg_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_users
UNION ALL SELECT 'stg_firms', count(*) FROM stg_firms
UNION ALL SELECT 'stg_events', count(*) FROM stg_events
UNION ALL SELECT 'source_quality_report', count(*) FROM source_quality_report
UNION ALL SELECT 'user_engagement', count(*) FROM user_engagement
UNION ALL SELECT 'firm_usage_summary', count(*) FROM firm_usage_summary
UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
UNION ALL SELECT 'power_users', count(*) FROM power_users
