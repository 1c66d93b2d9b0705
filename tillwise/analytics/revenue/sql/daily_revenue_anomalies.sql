WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), grid AS (
    SELECT channel_id,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM sales))::DATE AS day
    FROM (SELECT DISTINCT channel_id FROM sales)
), days AS (
    SELECT g.channel_id, day AS order_date, coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS revenue
    FROM grid g LEFT JOIN sales s ON s.channel_id IS NOT DISTINCT FROM g.channel_id AND s.order_date = day
    GROUP BY g.channel_id, day
)
SELECT *, avg(revenue) OVER baseline AS baseline_mean, stddev_samp(revenue) OVER baseline AS baseline_stddev,
       abs(28 * revenue - sum(revenue) OVER baseline) > 3 * 28 * baseline_stddev AS is_anomaly
FROM days
WINDOW baseline AS (PARTITION BY channel_id ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 28
