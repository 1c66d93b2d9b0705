WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), paid AS (
    SELECT order_id, sum(try_cast(payment_value AS DECIMAL(18,2)))::DECIMAL(18,2) AS total_payment_value
    FROM (SELECT DISTINCT * FROM raw_payments)
    WHERE regexp_full_match(payment_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    GROUP BY ALL
), arriving AS (
    SELECT order_id, user_key, channel_id, strftime(purchased_at, '%Y%m%d')::BIGINT AS date_key, order_status,
           total_payment_value
    FROM accepted LEFT JOIN paid USING (order_id)
    EXCEPT SELECT * FROM fact_orders
), sides AS (
    SELECT *, if(regexp_full_match(date_key::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])[0-9]{2}'),
                 (date_key::VARCHAR)[1:4] || '-' || (date_key::VARCHAR)[5:6], NULL) AS order_month
    FROM (
        SELECT 1 AS side, * FROM arriving UNION SELECT -1, * FROM fact_orders SEMI JOIN arriving USING (order_id)
    )
), paired AS (
    SELECT own.*, other.side IS NOT NULL AS known, own.order_month IS DISTINCT FROM other.order_month AS moves
    FROM sides own LEFT JOIN sides other ON own.order_id = other.order_id AND own.side <> other.side
)
SELECT order_month, count(*) FILTER (NOT known) AS inserted,
       count(*) FILTER (known AND NOT moves AND side = 1) AS corrected,
       count(*) FILTER (known AND moves AND side = 1) AS moved_in,
       count(*) FILTER (known AND moves AND side = -1) AS moved_out,
       coalesce(sum(side * total_payment_value::DECIMAL(20,2)), 0)::DECIMAL(28,2) AS payment_change
FROM paired
GROUP BY order_month
