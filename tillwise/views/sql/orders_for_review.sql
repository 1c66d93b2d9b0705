SELECT order_id, order_status, total_payment_value FROM fact_orders
ORDER BY total_payment_value DESC NULLS FIRST, order_id
