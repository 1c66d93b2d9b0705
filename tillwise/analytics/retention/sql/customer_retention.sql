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
)
SELECT user_key, channel_id, first_order_date, second_order_date,
       if(second_order_date - first_order_date <= 180, 0, 1) AS is_churned_180d,
       1 - is_churned_180d AS is_repeat_180d
FROM firsts
WHERE days_observed >= 180
