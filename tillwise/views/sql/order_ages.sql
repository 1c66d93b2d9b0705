SELECT order_id, full_date AS order_date, max(full_date) OVER () AS last_day,
       (last_day - order_date)::INT AS days_observed
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
