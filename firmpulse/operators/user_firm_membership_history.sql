-- Spells of known users: seats, and events before the first seat; gaps and islands over both.
WITH seat AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(firm_id AS VARCHAR) AS firm_id, assigned_at AS at_time FROM seat_roster
), stated AS (
    SELECT * FROM seat
    UNION ALL
    SELECT CAST(e.user_id AS VARCHAR), CAST(e.firm_id AS VARCHAR), e.created FROM query_events e
    WHERE e.firm_id IS NOT NULL AND e.created IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM seat_roster r WHERE r.user_id = e.user_id AND r.assigned_at <= e.created)
), instants AS (
    SELECT user_id, at_time, max(firm_id) AS firm_id FROM stated
    WHERE user_id IN (SELECT CAST(id AS VARCHAR) FROM users) GROUP BY user_id, at_time
), marked AS (
    SELECT *, lag(firm_id) OVER (PARTITION BY user_id ORDER BY at_time) AS previous_firm FROM instants
)
SELECT user_id, firm_id, at_time AS valid_from, lead(at_time) OVER (PARTITION BY user_id ORDER BY at_time) AS valid_to
FROM marked WHERE previous_firm IS DISTINCT FROM firm_id
