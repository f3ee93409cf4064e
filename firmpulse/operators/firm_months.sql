-- with: user_engagement
-- Every firm and month in one pass: totals, and how many users stand on each level of both scales.
WITH rolled AS (
    SELECT firm_id, month,
           {'all': sum(cnt_total_queries), 'assistant': sum(cnt_assistant_queries), 'vault': sum(cnt_vault_queries),
            'workflow': sum(cnt_workflow_queries), 'docs': sum(sum_docs)} AS used,
           count(*) AS members, count(first_active_date_in_month) AS busy,
           histogram(monthly_usage_days_level) AS by_days, histogram(monthly_query_volume_level) AS by_volume
    FROM user_engagement WHERE firm_id IS NOT NULL GROUP BY ALL
)
SELECT firm_id, month AS latest_complete_month,
       used['all']::BIGINT AS cnt_total_queries_latest, used['assistant']::BIGINT AS cnt_assistant_queries_latest,
       used['vault']::BIGINT AS cnt_vault_queries_latest, used['workflow']::BIGINT AS cnt_workflow_queries_latest,
       used['docs']::BIGINT AS cnt_docs_uploaded_latest,
       busy AS cnt_active_users_latest_month, members AS cnt_total_users_latest_month,
       CASE WHEN busy > 0 THEN ((2000 * used['all'] + busy) // (2 * busy))::DOUBLE / 1000 END AS queries_per_active_user_latest_month,
       coalesce(by_days['inactive'], 0)::BIGINT AS num_inactive_usage_users, coalesce(by_days['rare'], 0)::BIGINT AS num_rare_usage_users,
       coalesce(by_days['mild'], 0)::BIGINT AS num_mild_usage_users, coalesce(by_days['frequent'], 0)::BIGINT AS num_frequent_usage_users,
       coalesce(by_days['very_frequent'], 0)::BIGINT AS num_very_frequent_usage_users,
       coalesce(by_volume['none'], 0)::BIGINT AS num_no_query_volume_users, coalesce(by_volume['low'], 0)::BIGINT AS num_low_query_volume_users,
       coalesce(by_volume['moderate'], 0)::BIGINT AS num_moderate_query_volume_users, coalesce(by_volume['high'], 0)::BIGINT AS num_high_query_volume_users,
       coalesce(by_volume['very_high'], 0)::BIGINT AS num_very_high_query_volume_users
FROM rolled
