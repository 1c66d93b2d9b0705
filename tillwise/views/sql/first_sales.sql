SELECT user_key, order_id, full_date AS order_date, channel_id
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY full_date, order_id) = 1
