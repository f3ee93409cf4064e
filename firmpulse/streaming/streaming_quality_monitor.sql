-- with: source_quality_report
SELECT * FROM source_quality_report WHERE table_name = 'query_events'
