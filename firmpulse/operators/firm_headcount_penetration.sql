-- with: firm_usage_summary
SELECT firm_id, firm_size, cnt_users, cnt_active_users_latest_month,
       CASE WHEN firm_size <> 0 AND cnt_active_users_latest_month IS NOT NULL
            THEN sign(firm_size) * CAST((20000 * cnt_active_users_latest_month + abs(firm_size)) // (2 * abs(firm_size)) AS DOUBLE) / 10000
       END AS penetration
FROM firm_usage_summary
