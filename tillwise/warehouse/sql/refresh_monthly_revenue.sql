WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), paid AS (
    SELECT order_id, sum(try_cast(payment_value AS DECIMAL(18,2)))::DECIMAL(18,2) AS total_payment_value
    FROM (SELECT DISTINCT * FROM raw_payments)
    WHERE regexp_full_match(payment_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    GROUP BY ALL
), loaded AS (
    SELECT DISTINCT order_id, year_month, channel_id, order_status, total_payment_value
    FROM fact_orders JOIN dim_date USING (date_key)
), delivered AS (
    SELECT order_id, strftime(purchased_at, '%Y-%m') AS year_month, channel_id, order_status, total_payment_value
    FROM accepted LEFT JOIN paid USING (order_id)
), touched AS (
    SELECT year_month FROM delivered UNION SELECT year_month FROM loaded SEMI JOIN delivered USING (order_id)
)
SELECT year_month, channel_id, count(*) AS orders, sum(total_payment_value)::DECIMAL(28,2) AS revenue,
       year_month IN (SELECT * FROM touched) AS rewritten
FROM (SELECT * FROM delivered UNION ALL SELECT * FROM loaded ANTI JOIN delivered USING (order_id))
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY year_month, channel_id
