SELECT session_id,
       first(channel_id ORDER BY stage_timestamp NULLS LAST, channel_id) FILTER (channel_id IS NOT NULL)
           AS channel_id,
       min(stage_timestamp) AS started_at,
       max(stage_timestamp) AS ended_at,
       count(*) AS event_count,
       count(*) FILTER (stage = 'product_view') AS product_views,
       arg_max(stage, list_position(
           ['session_start', 'product_view', 'add_to_cart', 'checkout_start', 'purchase'], stage
       )) AS furthest_stage,
       starts_with(session_id, 'S-') AS converted
FROM (SELECT DISTINCT * FROM fact_events WHERE session_id IS NOT NULL)
GROUP BY session_id
