SELECT max(full_date) AS last_day
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
