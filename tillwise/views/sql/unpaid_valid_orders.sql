SELECT * FROM fact_orders WHERE order_status NOT IN ('canceled', 'unavailable') AND total_payment_value <= 0
