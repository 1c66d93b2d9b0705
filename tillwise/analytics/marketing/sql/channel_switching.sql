WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), steps AS (
    SELECT channel_id AS from_channel_id, lead(channel_id) OVER history AS to_channel_id,
           lead(order_date) OVER history - order_date AS gap
    FROM sales
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date, order_id)
)
SELECT from_channel_id, to_channel_id, count(*) AS repeat_orders,
       (((200 * sum(gap) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(18,2) AS mean_days_between,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel_id) AS share
FROM steps
WHERE gap IS NOT NULL
GROUP BY from_channel_id, to_channel_id
