WITH sales AS (
    SELECT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY order_date, order_id) AS order_number FROM sales
)
SELECT user_key, order_number, order_id, order_date,
       lead(order_date) OVER history AS next_order_date,
       (next_order_date - order_date)::INT AS days_to_next_order,
       coalesce(days_to_next_order > 180, true) AS is_churn_after_this_order,
       coalesce(sum(total_payment_value) OVER history, 0)::DECIMAL(28,2) AS revenue_to_date
FROM numbered
WINDOW history AS (PARTITION BY user_key ORDER BY order_number)
