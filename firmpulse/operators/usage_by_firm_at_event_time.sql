-- with: user_firm_membership_history
-- Each dated event in the firm of the spell that covers it.
SELECT h.firm_id, CAST(date_trunc('month', e.created) AS DATE) AS month,
       count(DISTINCT e.user_id) AS n_active_users,
       count(*) AS cnt_total_queries,
       CAST(sum(coalesce(e.num_docs, 0)) AS BIGINT) AS sum_docs,
       count(*) FILTER (WHERE upper(e.event_type) = 'ASSISTANT') AS cnt_assistant_queries,
       count(*) FILTER (WHERE upper(e.event_type) = 'VAULT') AS cnt_vault_queries,
       count(*) FILTER (WHERE upper(e.event_type) = 'WORKFLOW') AS cnt_workflow_queries
FROM query_events e
LEFT JOIN user_firm_membership_history h
  ON h.user_id = CAST(e.user_id AS VARCHAR) AND h.valid_from <= e.created AND (h.valid_to IS NULL OR h.valid_to > e.created)
WHERE e.created IS NOT NULL
GROUP BY h.firm_id, CAST(date_trunc('month', e.created) AS DATE)
