SELECT year_month, count(*) AS orders, count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS void_orders
FROM fact_orders JOIN dim_date USING (date_key)
GROUP BY year_month
