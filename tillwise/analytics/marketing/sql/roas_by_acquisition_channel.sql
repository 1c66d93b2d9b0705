WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), won AS (
    SELECT user_key, order_date, total_payment_value, first(order_date) OVER history AS first_order_date,
           first(channel_id) OVER history AS channel_id, first(year_month) OVER history AS year_month
    FROM sales
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date, order_id)
), totals AS (
    SELECT channel_id, channel_name, count(DISTINCT user_key) AS customers,
           coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS revenue
    FROM dim_marketing_channel LEFT JOIN won USING (channel_id)
    GROUP BY ALL
), in_cents AS (
    SELECT *, (100 * revenue)::HUGEINT AS n, (100 * total_spend)::HUGEINT AS d
    FROM totals NATURAL LEFT JOIN (
        SELECT channel_id, sum(spend_amount)::DECIMAL(28,2) AS total_spend FROM fact_channel_spend GROUP BY ALL
    )
)
SELECT * EXCLUDE (n, d),
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2) AS roas
FROM in_cents
