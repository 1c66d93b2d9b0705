WITH orders AS (
    SELECT DISTINCT order_id, user_key, channel_id, full_date AS sale_date
    FROM fact_orders LEFT JOIN dim_date USING (date_key)
), purchases AS (
    SELECT DISTINCT session_id, user_key, channel_id, stage_timestamp::DATE AS sale_date
    FROM fact_events WHERE stage = 'purchase' AND session_id IS NOT NULL
), fits AS (
    SELECT *, count(*) OVER (PARTITION BY user_key, channel_id, sale_date) = 1 AS is_only
    FROM orders JOIN purchases USING (user_key, channel_id, sale_date)
)
SELECT DISTINCT order_id, if(is_only, session_id, NULL) AS session_id, user_key, channel_id, sale_date,
       CASE is_only WHEN true THEN 'matched' WHEN false THEN 'ambiguous' ELSE 'no_session' END AS status
FROM orders LEFT JOIN fits USING (order_id, user_key, channel_id, sale_date)
UNION
SELECT NULL, session_id, user_key, channel_id, sale_date, if(is_only IS NULL, 'no_order', 'ambiguous')
FROM purchases LEFT JOIN fits USING (session_id, user_key, channel_id, sale_date)
WHERE is_only IS NOT true
