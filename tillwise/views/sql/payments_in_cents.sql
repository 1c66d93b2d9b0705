SELECT order_id, user_key AS customer, (total_payment_value::DECIMAL(28,2) * 100)::BIGINT AS cents FROM fact_orders
