-- with: user_engagement
SELECT firm_id, max(month) AS latest_complete_month
FROM user_engagement WHERE month < DATE '2024-06-01' GROUP BY firm_id
