SELECT full_date AS order_date, order_id, user_key, total_payment_value
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
ORDER BY order_date, order_id
