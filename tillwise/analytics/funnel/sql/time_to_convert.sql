WITH gaps AS (
    SELECT stage, stage_order, epoch_us(stage_timestamp) - epoch_us(lag(stage_timestamp) OVER steps) AS gap
    FROM fact_events
    WHERE starts_with(session_id, 'S-')
    WINDOW steps AS (
        PARTITION BY session_id ORDER BY stage_order NULLS LAST, stage_timestamp NULLS LAST, stage NULLS LAST
    )
    QUALIFY lag(stage_timestamp) OVER steps IS NOT NULL
), sums AS (
    SELECT stage, stage_order, count(*) AS n_sessions, sum(gap) AS n, count(gap)::HUGEINT * 60000000 AS d
    FROM gaps GROUP BY ALL
)
SELECT stage, n_sessions,
       (sign(n) * ((20 * abs(n) + d) // nullif(2 * d, 0))::BIGINT * 0.1)::DECIMAL(18,1)
           AS avg_minutes_since_prev_stage
FROM sums
ORDER BY stage_order NULLS LAST, stage NULLS LAST
