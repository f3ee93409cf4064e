-- with: firm_arr_history
-- As of 2024-06-20; periods of 90 days up to the contract's last day.
WITH h AS (
    SELECT *, lead(start_date) OVER w AS next_start_date, lead(arr_in_thousands) OVER w - arr_in_thousands AS next_arr_change
    FROM firm_arr_history WINDOW w AS (PARTITION BY firm_id ORDER BY start_date)
), d AS (SELECT *, least(end_date, DATE '2024-06-19') AS last_day FROM h WHERE end_date IS NOT NULL)
SELECT d.firm_id, d.start_date, d.end_date, d.arr_in_thousands,
       CASE WHEN next_start_date IS NOT NULL THEN 'renewed' WHEN end_date < DATE '2024-06-20' THEN 'lost' ELSE 'due' END AS outcome,
       next_start_date, next_arr_change,
       count(e.created) FILTER (WHERE CAST(e.created AS DATE) > last_day - 90) AS recent_queries,
       count(DISTINCT e.user_id) FILTER (WHERE CAST(e.created AS DATE) > last_day - 90) AS recent_users,
       count(e.created) FILTER (WHERE CAST(e.created AS DATE) <= last_day - 90) AS prior_queries,
       count(DISTINCT e.user_id) FILTER (WHERE CAST(e.created AS DATE) <= last_day - 90) AS prior_users
FROM d LEFT JOIN query_events e
  ON CAST(e.firm_id AS VARCHAR) = d.firm_id AND CAST(e.created AS DATE) <= last_day AND CAST(e.created AS DATE) > last_day - 180
GROUP BY ALL
