WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), paid AS (
    SELECT order_id, sum(try_cast(payment_value AS DECIMAL(18,2)))::DECIMAL(18,2) AS total_payment_value
    FROM (SELECT DISTINCT * FROM raw_payments)
    WHERE regexp_full_match(payment_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    GROUP BY ALL
), merged AS (
    SELECT order_id, user_key, channel_id, strftime(purchased_at, '%Y%m%d')::BIGINT AS date_key, order_status,
           total_payment_value
    FROM accepted LEFT JOIN paid USING (order_id)
    UNION SELECT * FROM fact_orders ANTI JOIN accepted USING (order_id)
), needed AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS full_date, strftime(day, '%Y-%m') AS year_month
    FROM (
        SELECT unnest(generate_series(min(purchased_at)::DATE, max(purchased_at)::DATE, INTERVAL 1 DAY)) AS day
        FROM accepted
    )
), dates AS (
    SELECT * FROM dim_date UNION ALL SELECT * FROM needed ANTI JOIN dim_date USING (date_key)
), buyers AS (
    SELECT user_key, min(purchased_at) AS first_order_date,
           last(customer_state ORDER BY purchased_at, order_id) FILTER (customer_state IS NOT NULL) AS customer_state
    FROM accepted WHERE user_key IS NOT NULL
    GROUP BY user_key
), users AS (
    SELECT user_key, least(b.first_order_date, u.first_order_date)::DATE AS first_day,
           coalesce(b.customer_state, u.customer_state) AS customer_state
    FROM buyers b FULL JOIN dim_users u USING (user_key)
), new_lines AS (
    SELECT order_id, line_no, user_key, product_key, try_cast(i.price AS DECIMAL(18,2)) AS price
    FROM raw_order_items i JOIN accepted USING (order_id)
    WHERE regexp_full_match(i.price, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
), lines AS (
    SELECT * FROM new_lines UNION SELECT * FROM fact_order_items ANTI JOIN new_lines USING (order_id, line_no)
), published (phases, table_name, fields, amount) AS (
    SELECT ['before', 'after'], 'fact_events', list_value(UNPACK(COLUMNS(*)::VARCHAR)), NULL
    FROM fact_events
    UNION ALL SELECT ['before', 'after'], 'fact_channel_spend', list_value(UNPACK(COLUMNS(*)::VARCHAR)), spend_amount
    FROM fact_channel_spend
    UNION ALL SELECT ['before', 'after'], 'dim_products', list_value(UNPACK(COLUMNS(*)::VARCHAR)), NULL
    FROM dim_products
    UNION ALL SELECT ['before', 'after'], 'dim_marketing_channel', list_value(UNPACK(COLUMNS(*)::VARCHAR)), NULL
    FROM dim_marketing_channel
    UNION ALL SELECT ['before'], 'fact_orders', list_value(UNPACK(COLUMNS(*)::VARCHAR)), total_payment_value
    FROM (SELECT DISTINCT * FROM fact_orders)
    UNION ALL SELECT ['after'], 'fact_orders', list_value(UNPACK(COLUMNS(*)::VARCHAR)), total_payment_value
    FROM merged
    UNION ALL SELECT ['before'], 'fact_order_items', list_value(UNPACK(COLUMNS(*)::VARCHAR)), price
    FROM (SELECT DISTINCT * FROM fact_order_items)
    UNION ALL SELECT ['after'], 'fact_order_items', list_value(UNPACK(COLUMNS(*)::VARCHAR)), price
    FROM lines
    UNION ALL SELECT ['before'], 'dim_users', list_value(UNPACK(COLUMNS(*)::VARCHAR)), NULL
    FROM dim_users
    UNION ALL SELECT ['after'], 'dim_users', list_value(UNPACK(COLUMNS(*)::VARCHAR)), NULL
    FROM users
    UNION ALL SELECT ['before'], 'dim_date', list_value(UNPACK(COLUMNS(*)::VARCHAR)), NULL
    FROM dim_date
    UNION ALL SELECT ['after'], 'dim_date', list_value(UNPACK(COLUMNS(*)::VARCHAR)), NULL
    FROM dates
), readings AS (
    SELECT phase, unnest([
        'fact_events', 'fact_orders', 'fact_order_items', 'fact_channel_spend',
        'dim_users', 'dim_products', 'dim_date', 'dim_marketing_channel'
    ]) AS table_name
    FROM (VALUES ('before'), ('after')) t (phase)
)
SELECT phase, table_name, count(fields) AS row_count,
       coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_fields,
       sum(amount)::DECIMAL(28,2) AS amount_total
FROM readings LEFT JOIN (SELECT unnest(phases) AS phase, * FROM published) USING (phase, table_name)
GROUP BY ALL
