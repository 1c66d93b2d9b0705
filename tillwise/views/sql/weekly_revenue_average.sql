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
), in_cents AS (
    SELECT *, (100 * sum(revenue) OVER week)::HUGEINT AS n, 100 * count(*) OVER week AS d FROM days
    WINDOW week AS (PARTITION BY channel_id ORDER BY order_date ROWS 6 PRECEDING)
)
SELECT * EXCLUDE (n, d),
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2)
           AS revenue_7d_avg
FROM in_cents
