WITH timed AS (
    SELECT * FROM fact_events WHERE starts_with(session_id, 'S-') AND stage_timestamp IS NOT NULL
), starts AS (
    SELECT session_id, channel_id, stage_timestamp AS started_at FROM timed WHERE stage = 'session_start'
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY stage_timestamp, channel_id NULLS LAST) = 1
), purchases AS (
    SELECT session_id, min(stage_timestamp) AS bought_at FROM timed WHERE stage = 'purchase' GROUP BY ALL
), durations AS (
    SELECT channel_id, count(*) AS sessions,
           list_sort(list((epoch_us(bought_at) - epoch_us(started_at)) / 1e6)) AS ascending
    FROM starts JOIN purchases USING (session_id)
    GROUP BY ALL
)
SELECT channel_id, sessions,
       ascending[(50 * sessions + 99) // 100] AS p50_seconds,
       ascending[(90 * sessions + 99) // 100] AS p90_seconds,
       ascending[(99 * sessions + 99) // 100] AS p99_seconds
FROM durations
