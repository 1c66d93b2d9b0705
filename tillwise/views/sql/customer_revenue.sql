SELECT user_key, coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS revenue
FROM dim_users LEFT JOIN (
    SELECT * FROM fact_orders JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
) USING (user_key)
GROUP BY ALL
