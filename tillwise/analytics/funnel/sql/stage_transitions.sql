WITH steps AS (
    SELECT DISTINCT session_id, stage_timestamp, stage_order, stage FROM fact_events
    WHERE session_id IS NOT NULL AND stage_timestamp IS NOT NULL AND stage IS NOT NULL
), hops AS (
    SELECT session_id, stage AS from_stage, lead(stage) OVER in_time AS to_stage
    FROM steps
    WINDOW in_time AS (PARTITION BY session_id ORDER BY stage_timestamp, stage_order NULLS LAST, stage)
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_stage) AS share
FROM (SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT session_id) AS sessions FROM hops GROUP BY ALL)
