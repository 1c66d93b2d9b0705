SELECT channel_id,
       sum(total_payment_value) FILTER (order_status IN ('canceled', 'unavailable'))::DECIMAL(28,2) AS lost_revenue
FROM fact_orders GROUP BY channel_id
