WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), touches AS (
    SELECT DISTINCT user_key, stage_timestamp, channel_id FROM fact_events
    WHERE stage = 'session_start' AND user_key IS NOT NULL AND stage_timestamp IS NOT NULL AND channel_id IS NOT NULL
), shares AS (
    SELECT year_month, t.channel_id, total_payment_value, 1 / count(*) OVER (PARTITION BY order_id) AS share
    FROM sales s
    LEFT JOIN touches t ON t.user_key = s.user_key AND stage_timestamp::DATE BETWEEN order_date - 30 AND order_date
)
SELECT year_month, channel_id, sum(share) AS credited_orders,
       sum(share * coalesce(total_payment_value, 0)) AS credited_revenue
FROM shares
GROUP BY ALL
