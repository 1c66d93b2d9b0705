WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), won AS (
    SELECT user_key, order_date, total_payment_value, first(order_date) OVER history AS first_order_date,
           first(channel_id) OVER history AS channel_id, first(year_month) OVER history AS year_month
    FROM sales
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date, order_id)
), cohorts AS (
    SELECT channel_id, year_month, count(DISTINCT user_key) AS eligible_customers,
           coalesce(sum(total_payment_value) FILTER (order_date - first_order_date <= 180), 0) AS revenue
    FROM won
    WHERE channel_id IS NOT NULL AND first_order_date + 180 <= (SELECT max(order_date) FROM sales)
    GROUP BY channel_id, year_month
), acquired AS (
    SELECT channel_id, year_month, count(DISTINCT user_key) AS new_customers
    FROM fact_orders JOIN dim_date USING (date_key)
    SEMI JOIN (SELECT user_key, first_order_date::DATE AS full_date FROM dim_users) USING (user_key, full_date)
    GROUP BY ALL
), booked AS (
    SELECT channel_id, year_month, sum(spend_amount)::DECIMAL(28,2) AS spend FROM fact_channel_spend GROUP BY ALL
)
SELECT channel_id, year_month, eligible_customers, revenue::DOUBLE / eligible_customers AS value_180d,
       coalesce(a.new_customers, 0) AS new_customers, spend::DOUBLE / a.new_customers AS cac,
       value_180d / nullif(cac, 0) AS value_to_cac
FROM cohorts NATURAL LEFT JOIN acquired a NATURAL LEFT JOIN booked
