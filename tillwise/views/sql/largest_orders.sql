SELECT DISTINCT order_id, user_key, total_payment_value FROM fact_orders
WHERE order_status NOT IN ('canceled', 'unavailable')
ORDER BY total_payment_value DESC NULLS LAST, order_id
LIMIT 100
