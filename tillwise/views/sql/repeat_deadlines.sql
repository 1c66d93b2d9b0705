SELECT user_key, min(full_date) AS first_order_date, first_order_date + 180 AS repeat_deadline
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY user_key
