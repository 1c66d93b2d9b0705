WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), spine AS (
    SELECT user_key, last_day(unnest(generate_series(
        date_trunc('month', min(order_date)), (SELECT max(order_date) FROM sales), INTERVAL 1 MONTH
    ))) AS snapshot_date
    FROM sales GROUP BY user_key
), visited AS (
    SELECT user_key, snapshot_date, count(DISTINCT session_id) AS sessions
    FROM spine JOIN fact_events USING (user_key)
    WHERE snapshot_date - stage_timestamp::DATE BETWEEN 0 AND 180
    GROUP BY ALL
)
SELECT user_key, snapshot_date, count(*) AS orders_to_date,
       coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS revenue_to_date,
       count(*) FILTER (snapshot_date - order_date <= 180) AS orders_last_180d,
       coalesce(sum(total_payment_value) FILTER (snapshot_date - order_date <= 180), 0)::DECIMAL(28,2)
           AS revenue_last_180d,
       min(snapshot_date - order_date)::INT AS recency_days, coalesce(sessions, 0) AS sessions_last_180d
FROM spine JOIN sales USING (user_key) LEFT JOIN visited USING (user_key, snapshot_date)
WHERE order_date <= snapshot_date
GROUP BY ALL
