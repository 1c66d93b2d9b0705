WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), touches AS (
    SELECT DISTINCT user_key, stage_timestamp, channel_id FROM fact_events
    WHERE stage = 'session_start' AND user_key IS NOT NULL AND stage_timestamp IS NOT NULL AND channel_id IS NOT NULL
)
SELECT order_id, order_date, s.channel_id AS order_channel_id, total_payment_value,
       stage_timestamp AS touch_at, t.channel_id AS touch_channel_id
FROM sales s
LEFT JOIN touches t ON t.user_key = s.user_key AND stage_timestamp::DATE BETWEEN order_date - 30 AND order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY stage_timestamp DESC, t.channel_id) = 1
