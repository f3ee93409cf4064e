-- Events with a feedback score outside 1..5.
SELECT * FROM query_events WHERE feedback_score IS NOT NULL AND (feedback_score < 1 OR feedback_score > 5)
