SELECT user_key, min(full_date) AS first_order_date
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY user_key
QUALIFY max(max(full_date)) OVER () - min(full_date) >= 180
