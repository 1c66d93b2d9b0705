WITH totals(table_name, row_count, amount, blanks) AS (
    SELECT 'fact_events', count(*), NULL,
           sum(list_sum([unpack((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)])) FROM fact_events
    UNION ALL
    SELECT 'fact_orders', count(*), sum(total_payment_value),
           sum(list_sum([unpack((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)])) FROM fact_orders
    UNION ALL
    SELECT 'fact_order_items', count(*), sum(price),
           sum(list_sum([unpack((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)])) FROM fact_order_items
    UNION ALL
    SELECT 'fact_channel_spend', count(*), sum(spend_amount),
           sum(list_sum([unpack((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)])) FROM fact_channel_spend
    UNION ALL
    SELECT 'dim_users', count(*), NULL,
           sum(list_sum([unpack((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)])) FROM dim_users
    UNION ALL
    SELECT 'dim_products', count(*), NULL,
           sum(list_sum([unpack((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)])) FROM dim_products
    UNION ALL
    SELECT 'dim_date', count(*), NULL,
           sum(list_sum([unpack((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)])) FROM dim_date
    UNION ALL
    SELECT 'dim_marketing_channel', count(*), NULL,
           sum(list_sum([unpack((coalesce(COLUMNS(*)::VARCHAR, '') = '')::INT)])) FROM dim_marketing_channel
)
SELECT table_name, row_count, coalesce(blanks, 0)::BIGINT AS blank_fields, amount::DECIMAL(28,2) AS amount_total
FROM totals
