SELECT order_id, full_date AS order_date, total_payment_value
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
QUALIFY total_payment_value * count(total_payment_value) OVER () > sum(total_payment_value) OVER ()
