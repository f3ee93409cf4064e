WITH f AS (SELECT DISTINCT id, created FROM firms WHERE id IS NOT NULL AND created IS NOT NULL),
e AS (SELECT firm_id, min(CAST(created AS DATE)) AS first_event_date FROM query_events
      WHERE created IS NOT NULL AND firm_id IS NOT NULL GROUP BY firm_id)
SELECT CAST(f.id AS VARCHAR) AS firm_id, f.created AS created_date, e.first_event_date,
       CAST(f.created - e.first_event_date AS INTEGER) AS days_before
FROM f JOIN e ON e.firm_id = f.id
WHERE e.first_event_date < f.created
