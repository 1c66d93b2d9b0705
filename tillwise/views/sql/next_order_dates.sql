SELECT *, lead(order_date) OVER (PARTITION BY user_key ORDER BY order_date, order_id) AS next_order_date
FROM (
    SELECT DISTINCT order_id, user_key, full_date AS order_date
    FROM fact_orders JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
)
