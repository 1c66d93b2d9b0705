WITH RECURSIVE steps(step, stage) AS (
    VALUES (1, 'session_start'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout_start'), (5, 'purchase')
), timed AS (
    SELECT * FROM fact_events JOIN steps USING (stage)
    WHERE session_id IS NOT NULL AND stage_timestamp IS NOT NULL
), starts AS (
    SELECT session_id, date_trunc('month', stage_timestamp)::DATE AS start_month, channel_id, step,
           stage_timestamp AS reached_at
    FROM timed WHERE step = 1
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY stage_timestamp, channel_id NULLS LAST) = 1
), passes AS (
    SELECT * FROM starts
    UNION ALL
    SELECT p.session_id, p.start_month, p.channel_id, e.step, min(e.stage_timestamp)
    FROM passes p
    JOIN timed e ON e.session_id = p.session_id AND e.step = p.step + 1 AND e.stage_timestamp >= p.reached_at
    GROUP BY ALL
), counts AS (
    SELECT start_month, channel_id, s.step, s.stage, count(*) FILTER (p.step = s.step) AS sessions_reached
    FROM passes p JOIN steps s ON s.step >= p.step
    GROUP BY ALL
)
SELECT *, sessions_reached / nullif(lag(sessions_reached) OVER down, 0) AS share_of_prev_step
FROM counts
WINDOW down AS (PARTITION BY start_month, channel_id ORDER BY step)
