WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
)
SELECT DISTINCT order_id, line_no, user_key, product_key, try_cast(i.price AS DECIMAL(18,2)) AS price
FROM raw_order_items i JOIN accepted USING (order_id)
WHERE regexp_full_match(i.price, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
