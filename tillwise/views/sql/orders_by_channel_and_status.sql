SELECT channel_id, order_status, count(*) AS orders FROM fact_orders GROUP BY ALL
