WITH entries AS (
    SELECT channel_id, year_month, spend_amount, true AS is_booking FROM fact_channel_spend
    UNION ALL BY NAME
    SELECT channel_id, strftime(stage_timestamp, '%Y-%m') AS year_month, session_id FROM fact_events
    WHERE stage = 'session_start' AND session_id IS NOT NULL AND stage_timestamp IS NOT NULL
    UNION ALL BY NAME
    SELECT channel_id, year_month, order_id FROM fact_orders JOIN dim_date USING (date_key)
)
SELECT channel_id, year_month, count(is_booking) AS spend_rows, sum(spend_amount)::DECIMAL(28,2) AS booked_spend,
       count(DISTINCT session_id) AS sessions, (sessions * avg_cost_per_session)::DECIMAL(28,2) AS planned_spend,
       count(DISTINCT order_id) AS orders
FROM entries LEFT JOIN dim_marketing_channel USING (channel_id)
WHERE channel_id IS NOT NULL
GROUP BY channel_id, year_month, avg_cost_per_session
