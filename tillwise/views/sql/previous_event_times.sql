SELECT *, lag(stage_timestamp) OVER steps AS previous_at
FROM (SELECT DISTINCT session_id, stage_order, stage, stage_timestamp FROM fact_events WHERE session_id IS NOT NULL)
WINDOW steps AS (PARTITION BY session_id ORDER BY stage_order NULLS LAST, stage_timestamp NULLS LAST, stage NULLS LAST)
