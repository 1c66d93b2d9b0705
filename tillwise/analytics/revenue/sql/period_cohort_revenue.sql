WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), aged AS (
    SELECT *, order_date - first_order_date::DATE AS age
    FROM sales JOIN dim_users USING (user_key)
    WHERE date_diff('quarter', first_order_date::DATE, (SELECT max(full_date) - 179 FROM dim_date)) = 1
)
SELECT (age // 30 * 30)::INT AS age_days, count(DISTINCT user_key) AS buyers, count(*) AS orders,
       coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS revenue
FROM aged WHERE age BETWEEN 0 AND 180
GROUP BY ALL
ORDER BY age_days
