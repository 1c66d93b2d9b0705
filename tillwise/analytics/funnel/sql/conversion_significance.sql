WITH sessions AS (
    SELECT session_id, channel_id FROM fact_events
    WHERE stage = 'session_start' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY stage_timestamp NULLS LAST, channel_id NULLS LAST) = 1
), samples AS (
    SELECT channel_id, count(*) AS n,
           count(*) FILTER (session_id IN (SELECT session_id FROM fact_events WHERE stage = 'purchase')) AS k
    FROM sessions SEMI JOIN dim_marketing_channel USING (channel_id)
    GROUP BY channel_id
), rates AS (
    SELECT *, k / n AS p, 1.959963984540054::DOUBLE AS z, sum(k) OVER () / sum(n) OVER () AS pooled,
           nullif(sum(n) OVER () - n, 0) AS other_n, sum(k) OVER () - k AS other_k
    FROM samples
)
SELECT channel_id, n AS sessions, k AS purchases, p AS conversion_rate,
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS rate_low,
       (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS rate_high,
       (p - other_k / other_n) / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / other_n)), 0) AS z_score
FROM rates
