WITH facts AS (
    SELECT DISTINCT 'event' AS fact, * FROM fact_events
    UNION ALL BY NAME SELECT DISTINCT 'order' AS fact, * FROM fact_orders LEFT JOIN dim_date USING (date_key)
    UNION ALL BY NAME SELECT DISTINCT 'line' AS fact, * FROM fact_order_items
    UNION ALL BY NAME SELECT 'spend' AS fact, * FROM fact_channel_spend
), dangling AS (
    SELECT 'dim_users' AS table_name, user_key AS member_key, fact, full_date
    FROM facts ANTI JOIN dim_users USING (user_key)
    UNION ALL SELECT 'dim_products', product_key, fact, NULL FROM facts ANTI JOIN dim_products USING (product_key)
    UNION ALL SELECT 'dim_marketing_channel', channel_id, fact, NULL
    FROM facts ANTI JOIN dim_marketing_channel USING (channel_id)
)
SELECT table_name, member_key, min(full_date)::TIMESTAMP AS first_order_date,
       count(*) FILTER (fact = 'event') AS event_rows, count(*) FILTER (fact = 'order') AS order_rows,
       count(*) FILTER (fact = 'line') AS line_rows, count(*) FILTER (fact = 'spend') AS spend_rows
FROM dangling WHERE member_key IS NOT NULL
GROUP BY ALL
