SELECT * FROM fact_events WHERE starts_with(session_id, 'S-')
