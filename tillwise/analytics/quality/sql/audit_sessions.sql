WITH events AS (
    SELECT *, list_position(['session_start', 'product_view', 'add_to_cart', 'checkout_start', 'purchase'], stage)
               AS step
    FROM fact_events WHERE session_id IS NOT NULL
), firsts AS (
    SELECT session_id, step, min(stage_timestamp) AS first_at FROM events GROUP BY ALL
), reversed AS (
    SELECT session_id FROM firsts x JOIN firsts y USING (session_id) WHERE x.step > y.step AND x.first_at < y.first_at
), flagged AS (
    SELECT session_id,
           starts_with(session_id, 'S-') AND count(*) FILTER (step = 5) = 0 AS prefix_without_purchase,
           NOT starts_with(session_id, 'S-') AND count(*) FILTER (step = 5) > 0 AS purchase_without_prefix,
           count(DISTINCT step) < coalesce(max(step), 0) AS skipped_stage,
           session_id IN (SELECT session_id FROM reversed) AS time_reversed,
           count(DISTINCT channel_id) > 1 AS mixed_channels
    FROM events GROUP BY session_id
)
SELECT * FROM flagged
WHERE prefix_without_purchase OR purchase_without_prefix OR skipped_stage OR time_reversed OR mixed_channels
