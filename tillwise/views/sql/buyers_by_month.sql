SELECT year_month, count(DISTINCT user_key) AS buyers
FROM fact_orders JOIN dim_date USING (date_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
