-- with: stg_events, user_firm_membership
SELECT e.user_id,
       m.firm_id,
       CAST(date_trunc('month', e.created) AS DATE) AS month,
       CAST(e.created AS DATE) AS created_date,
       e.event_type,
       e.num_docs,
       e.feedback_score
FROM stg_events e LEFT JOIN user_firm_membership m ON m.user_id = e.user_id
