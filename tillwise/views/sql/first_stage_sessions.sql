SELECT *, first(sessions_reached) OVER (ORDER BY stage_order NULLS LAST, stage NULLS LAST) AS entering_sessions
FROM (SELECT stage_order, stage, count(DISTINCT session_id) AS sessions_reached FROM fact_events GROUP BY ALL)
