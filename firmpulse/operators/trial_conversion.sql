WITH t AS (
    SELECT *, row_number() OVER (PARTITION BY firm_id ORDER BY start_date, signed_at DESC, contract_id DESC) AS place
    FROM firm_contracts WHERE plan = 'trial'
), trial AS (
    SELECT firm_id, start_date AS trial_start, end_date AS trial_end,
           (SELECT min(p.start_date) FROM firm_contracts p WHERE p.plan = 'paid' AND p.firm_id = t.firm_id AND p.start_date >= t.start_date) AS paid_start
    FROM t WHERE place = 1
)
SELECT CAST(trial.firm_id AS VARCHAR) AS firm_id, trial_start, trial_end, paid_start,
       count(e.created) AS cnt_queries, count(DISTINCT e.user_id) AS active_users, count(DISTINCT CAST(e.created AS DATE)) AS active_days
FROM trial LEFT JOIN query_events e
  ON e.firm_id = trial.firm_id AND CAST(e.created AS DATE) >= trial_start
 AND (trial_end IS NULL OR CAST(e.created AS DATE) <= trial_end) AND (paid_start IS NULL OR CAST(e.created AS DATE) < paid_start)
GROUP BY trial.firm_id, trial_start, trial_end, paid_start
