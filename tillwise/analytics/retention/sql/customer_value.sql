WITH sales AS (
    SELECT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), firsts AS (
    SELECT * RENAME (order_date AS first_order_date), lead(order_date) OVER history AS second_order_date,
           max(order_date) OVER () - order_date AS days_observed
    FROM sales
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date, order_id)
    QUALIFY row_number() OVER history = 1
), early AS (
    SELECT * FROM sales QUALIFY order_date - min(order_date) OVER (PARTITION BY user_key) <= 180
), spending AS (
    SELECT user_key, count(DISTINCT order_id) AS orders, sum(total_payment_value) AS revenue
    FROM early GROUP BY ALL
)
SELECT f.user_key, channel_id, first_order_date, date_trunc('month', first_order_date)::DATE AS cohort_month,
       second_order_date,
       if(second_order_date - first_order_date <= 180, 1, 0) AS is_repeat_180d,
       1 - is_repeat_180d AS is_churned_180d,
       (second_order_date - first_order_date)::INT AS days_to_second_order,
       coalesce(orders, 0) AS orders_180d,
       coalesce(revenue, 0)::DECIMAL(28,2) AS revenue_180d
FROM firsts f LEFT JOIN spending USING (user_key)
WHERE days_observed >= 180
