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
), counts AS (
    SELECT horizon_days, channel_id, count(*) AS n,
           count(*) - count(*) FILTER (second_order_date - first_order_date <= horizon_days) AS lost
    FROM firsts JOIN (VALUES (30), (60), (90), (180), (365)) h(horizon_days) ON days_observed >= horizon_days
    GROUP BY horizon_days, channel_id
)
SELECT horizon_days, channel_id, n AS eligible_customers, lost AS churned_customers,
       ((20000 * lost + n) // (2 * n) * 0.01)::DECIMAL(18,2) AS churn_rate_pct
FROM counts
