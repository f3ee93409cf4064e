-- with: firm_monthly_arr
WITH a AS (SELECT firm_id, month, coalesce(arr_in_thousands, 0) AS arr FROM firm_monthly_arr),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2023-02-01', DATE '2024-06-02', INTERVAL 1 MONTH) t(m)),
firms AS (SELECT DISTINCT firm_id FROM a),
pairs AS (
    SELECT months.month, firms.firm_id, now.arr AS now_arr, before.arr AS before_arr
    FROM months CROSS JOIN firms
    LEFT JOIN a AS now ON now.firm_id = firms.firm_id AND now.month = months.month
    LEFT JOIN a AS before ON before.firm_id = firms.firm_id AND before.month = CAST(months.month - INTERVAL 1 MONTH AS DATE)
), m AS (
    SELECT month,
           CASE WHEN before_arr IS NULL AND now_arr IS NOT NULL THEN 'new'
                WHEN now_arr IS NULL AND before_arr IS NOT NULL THEN 'churn'
                WHEN now_arr > before_arr THEN 'expansion'
                WHEN now_arr < before_arr THEN 'contraction' END AS movement,
           coalesce(now_arr, 0) - coalesce(before_arr, 0) AS change
    FROM pairs
)
SELECT month, movement, CAST(count(*) AS BIGINT) AS n_firms, CAST(sum(change) AS BIGINT) AS arr_change
FROM m WHERE movement IS NOT NULL GROUP BY month, movement
