WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), observations AS (
    SELECT user_key, customer_state, purchased_at, order_id FROM accepted
    UNION ALL SELECT user_key, customer_state, NULL, NULL FROM dim_users
), moves AS (
    SELECT * FROM observations WHERE user_key IS NOT NULL AND customer_state IS NOT NULL
    QUALIFY customer_state IS DISTINCT FROM
            lag(customer_state) OVER (PARTITION BY user_key ORDER BY purchased_at NULLS FIRST, order_id)
)
SELECT user_key, row_number() OVER history AS version, customer_state, purchased_at AS valid_from,
       lead(purchased_at) OVER history AS valid_to, lead(user_key) OVER history IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY user_key ORDER BY purchased_at NULLS FIRST, order_id)
