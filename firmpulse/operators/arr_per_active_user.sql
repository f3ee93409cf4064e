-- with: firm_usage_summary
SELECT firm_id, arr_in_thousands_usd, cnt_active_users_latest_month,
       CASE WHEN cnt_active_users_latest_month > 0 AND arr_in_thousands_usd IS NOT NULL
            THEN sign(arr_in_thousands_usd) * CAST((2000 * abs(arr_in_thousands_usd) + cnt_active_users_latest_month) // (2 * cnt_active_users_latest_month) AS DOUBLE) / 1000
       END AS arr_per_active_user
FROM firm_usage_summary
