-- with: firm_usage_summary
WITH d AS (
    SELECT DISTINCT firm_id, cnt_total_queries_latest FROM firm_usage_summary
    WHERE firm_id IS NOT NULL AND cnt_total_queries_latest IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY cnt_total_queries_latest DESC, firm_id ASC) AS INTEGER) AS rank,
       firm_id, cnt_total_queries_latest
FROM d
QUALIFY rank <= 10
