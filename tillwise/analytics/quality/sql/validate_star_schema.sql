WITH keys(table_name, column_name, n, filled, known) AS (
    SELECT 'fact_events', 'channel_id', count(*), count(channel_id),
           count(*) FILTER (channel_id IN (SELECT channel_id FROM dim_marketing_channel)) FROM fact_events
    UNION ALL
    SELECT 'fact_events', 'user_key', count(*), count(user_key),
           count(*) FILTER (user_key IN (SELECT user_key FROM dim_users)) FROM fact_events
    UNION ALL
    SELECT 'fact_orders', 'user_key', count(*), count(user_key),
           count(*) FILTER (user_key IN (SELECT user_key FROM dim_users)) FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'channel_id', count(*), count(channel_id),
           count(*) FILTER (channel_id IN (SELECT channel_id FROM dim_marketing_channel)) FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'date_key', count(*), count(date_key),
           count(*) FILTER (date_key IN (SELECT date_key FROM dim_date)) FROM fact_orders
    UNION ALL
    SELECT 'fact_order_items', 'order_id', count(*), count(order_id),
           count(*) FILTER (order_id IN (SELECT order_id FROM fact_orders)) FROM fact_order_items
    UNION ALL
    SELECT 'fact_order_items', 'user_key', count(*), count(user_key),
           count(*) FILTER (user_key IN (SELECT user_key FROM dim_users)) FROM fact_order_items
    UNION ALL
    SELECT 'fact_order_items', 'product_key', count(*), count(product_key),
           count(*) FILTER (product_key IN (SELECT product_key FROM dim_products)) FROM fact_order_items
    UNION ALL
    SELECT 'fact_channel_spend', 'channel_id', count(*), count(channel_id),
           count(*) FILTER (channel_id IN (SELECT channel_id FROM dim_marketing_channel)) FROM fact_channel_spend
), amounts(table_name, column_name, n, filled, negative) AS (
    SELECT 'fact_orders', 'total_payment_value', count(*), count(total_payment_value),
           count(*) FILTER (total_payment_value < 0) FROM fact_orders
    UNION ALL
    SELECT 'fact_order_items', 'price', count(*), count(price),
           count(*) FILTER (price < 0) FROM fact_order_items
    UNION ALL
    SELECT 'fact_channel_spend', 'spend_amount', count(*), count(spend_amount),
           count(*) FILTER (spend_amount < 0) FROM fact_channel_spend
), repeats(table_name, n, different) AS (
    SELECT 'fact_events', count(*), count(DISTINCT t) FROM fact_events t
    UNION ALL
    SELECT 'fact_orders', count(*), count(DISTINCT t) FROM fact_orders t
    UNION ALL
    SELECT 'fact_order_items', count(*), count(DISTINCT t) FROM fact_order_items t
    UNION ALL
    SELECT 'fact_channel_spend', count(*), count(DISTINCT t) FROM fact_channel_spend t
)
SELECT table_name, column_name, 'null_key' AS rule, n AS rows_checked, n - filled AS violations FROM keys
UNION ALL SELECT table_name, column_name, 'unknown_key', n, filled - known FROM keys
UNION ALL SELECT table_name, column_name, 'null_amount', n, n - filled FROM amounts
UNION ALL SELECT table_name, column_name, 'negative_amount', n, negative FROM amounts
UNION ALL SELECT table_name, '*', 'repeated_row', n, n - different FROM repeats
