SELECT stage_order, stage, n AS sessions_reached,
       ((20000 * n + entered) // nullif(2 * entered, 0) * 0.01)::DECIMAL(18,2) AS pct_of_total,
       ((20000 * n + earlier) // nullif(2 * earlier, 0) * 0.01)::DECIMAL(18,2) AS pct_of_prev_stage,
       earlier - n AS drop_off_count
FROM (
    SELECT *, first(n) OVER down AS entered, lag(n) OVER down AS earlier
    FROM (SELECT stage_order, stage, count(DISTINCT session_id) AS n FROM fact_events GROUP BY ALL)
    WINDOW down AS (ORDER BY stage_order NULLS LAST, stage NULLS LAST)
)
ORDER BY stage_order NULLS LAST, stage NULLS LAST
