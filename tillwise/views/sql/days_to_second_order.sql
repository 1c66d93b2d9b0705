SELECT user_key, (list_sort(list(full_date))[2] - min(full_date))::INT AS days_to_second_order
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY user_key
