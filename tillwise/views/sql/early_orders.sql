SELECT order_id, user_key, full_date AS order_date, first_order_date::DATE AS first_day
FROM fact_orders JOIN dim_date USING (date_key) JOIN dim_users USING (user_key)
WHERE order_date - first_day BETWEEN 0 AND 180
