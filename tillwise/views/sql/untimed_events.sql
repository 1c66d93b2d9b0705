SELECT * FROM fact_events WHERE session_id IS NOT NULL AND stage_timestamp IS NULL
