WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), months AS (
    SELECT year_month, channel_id, count(*) AS orders, sum(total_payment_value)::DECIMAL(28,2) AS revenue
    FROM sales GROUP BY ALL
)
SELECT * FROM months
ORDER BY year_month, revenue DESC NULLS LAST, channel_id NULLS LAST
