WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), delivered AS (
    SELECT user_key, min(purchased_at) AS first_order_date,
           last(customer_state ORDER BY purchased_at, order_id) FILTER (customer_state IS NOT NULL) AS customer_state
    FROM accepted WHERE user_key IS NOT NULL
    GROUP BY user_key
), different AS (
    SELECT user_key, least(d.first_order_date, u.first_order_date) AS first_order_date,
           coalesce(d.customer_state, u.customer_state) AS customer_state
    FROM delivered d LEFT JOIN dim_users u USING (user_key)
    EXCEPT SELECT * FROM dim_users
)
SELECT *, if(user_key IN (SELECT user_key FROM dim_users), 'updated', 'inserted') AS action FROM different
UNION ALL
SELECT *, 'unchanged' FROM dim_users ANTI JOIN different USING (user_key)
