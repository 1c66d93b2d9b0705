WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), periods AS (
    SELECT user_key, channel_id, unnest(['month', 'quarter', 'year', 'all']) AS grain,
           unnest([
               date_trunc('month', order_date), date_trunc('quarter', order_date), date_trunc('year', order_date), NULL
           ])::DATE AS period_start
    FROM sales
)
SELECT grain, period_start, grouping(channel_id) = 0 AS by_channel, channel_id, count(DISTINCT user_key) AS buyers
FROM periods
GROUP BY grain, period_start, ROLLUP (channel_id)
