SELECT order_id, line_no, full_date AS order_date, order_status, channel_name, customer_state,
       coalesce(product_category_name_english, category_name) AS category_name, price
FROM (SELECT DISTINCT * FROM fact_order_items)
LEFT JOIN (SELECT DISTINCT order_id, channel_id, date_key, order_status FROM fact_orders) USING (order_id)
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_marketing_channel USING (channel_id)
LEFT JOIN dim_users USING (user_key)
LEFT JOIN dim_products USING (product_key)
LEFT JOIN category_translation ON category_name = product_category_name
