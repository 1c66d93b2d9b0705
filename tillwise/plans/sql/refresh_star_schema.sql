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
), dated AS (
    SELECT * FROM merged LEFT JOIN (
        SELECT * FROM dim_date UNION ALL SELECT * FROM needed ANTI JOIN dim_date USING (date_key)
    ) USING (date_key)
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
), facts AS (
    SELECT year_month, customer_state, order_id, total_payment_value,
           if(full_date = first_day, user_key, NULL) AS newcomer
    FROM dated LEFT JOIN users USING (user_key)
    UNION ALL BY NAME
    SELECT year_month, customer_state, line_no, price
    FROM lines LEFT JOIN users USING (user_key) LEFT JOIN dated USING (order_id)
)
SELECT year_month, customer_state, count(order_id) AS orders,
       coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS payment_total, count(line_no) AS line_count,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS line_total, count(DISTINCT newcomer) AS new_customers
FROM facts
GROUP BY ALL
