-- Repeated non-NULL user ids.
SELECT id AS value, CAST(count(*) AS BIGINT) AS n_records
FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
