SELECT session_id, (epoch_us(max(stage_timestamp)) - epoch_us(min(stage_timestamp))) / 60e6 AS minutes
FROM fact_events WHERE session_id IS NOT NULL GROUP BY ALL
