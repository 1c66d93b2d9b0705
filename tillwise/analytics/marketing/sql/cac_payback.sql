WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), won AS (
    SELECT user_key, order_date, total_payment_value, first(order_date) OVER history AS first_order_date,
           first(channel_id) OVER history AS channel_id, first(year_month) OVER history AS year_month
    FROM sales
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date, order_id)
), booked AS (
    SELECT channel_id, year_month, sum(spend_amount)::DECIMAL(28,2) AS spend FROM fact_channel_spend GROUP BY ALL
), progress AS (
    SELECT *, sum(total_payment_value) OVER (PARTITION BY channel_id, year_month ORDER BY age) AS so_far
    FROM (SELECT *, datediff('month', first_order_date, order_date)::INT AS age FROM won)
)
SELECT channel_id, year_month, count(DISTINCT user_key) AS customers, spend,
       coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS revenue_to_date,
       min(age) FILTER (so_far >= spend) AS payback_months
FROM progress NATURAL JOIN booked
WHERE spend > 0
GROUP BY channel_id, year_month, spend
