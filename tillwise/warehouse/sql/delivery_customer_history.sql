WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), sales AS (
    SELECT DISTINCT o.*, full_date AS order_date
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT user_key, delivered_orders, count(order_id) AS earlier_orders,
       coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS earlier_revenue, max(order_date) AS last_order_date
FROM (SELECT user_key, count(*) AS delivered_orders FROM accepted GROUP BY ALL) LEFT JOIN sales USING (user_key)
WHERE user_key IS NOT NULL
GROUP BY ALL
