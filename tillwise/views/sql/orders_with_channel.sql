SELECT order_id, channel_name, channel_type, total_payment_value
FROM fact_orders JOIN dim_marketing_channel USING (channel_id)
