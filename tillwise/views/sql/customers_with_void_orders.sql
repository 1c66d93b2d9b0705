SELECT channel_id, count(DISTINCT user_key) FILTER (order_status IN ('canceled', 'unavailable')) AS customers
FROM fact_orders GROUP BY channel_id
