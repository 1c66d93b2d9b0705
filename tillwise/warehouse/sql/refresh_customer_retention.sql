WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), loaded AS (
    SELECT DISTINCT order_id, user_key, channel_id, order_status, full_date AS order_date
    FROM fact_orders JOIN dim_date USING (date_key)
), sides AS (
    SELECT 'before' AS side, * FROM loaded
    UNION ALL SELECT 'after', * FROM loaded ANTI JOIN accepted USING (order_id)
    UNION ALL SELECT 'after', order_id, user_key, channel_id, order_status, purchased_at::DATE FROM accepted
), retention AS (
    SELECT side, user_key, channel_id, order_date AS first_order_date,
           lead(order_date) OVER history AS second_order_date
    FROM sides WHERE order_status NOT IN ('canceled', 'unavailable')
    WINDOW history AS (PARTITION BY side, user_key ORDER BY order_date, order_id)
    QUALIFY row_number() OVER history = 1 AND max(order_date) OVER (PARTITION BY side) - order_date >= 180
), one_sided AS (
    SELECT * EXCLUDE (side), min(side) AS side FROM retention GROUP BY ALL HAVING count(*) = 1
)
SELECT user_key,
       CASE WHEN count(*) OVER (PARTITION BY user_key) = 2 THEN 'updated'
            WHEN side = 'after' THEN 'inserted' ELSE 'deleted' END AS change,
       channel_id, first_order_date, second_order_date,
       if(second_order_date - first_order_date <= 180, 1, 0) AS is_repeat_180d
FROM one_sided
QUALIFY side = 'after' OR change = 'deleted'
