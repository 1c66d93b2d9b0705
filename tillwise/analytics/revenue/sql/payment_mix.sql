WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), paid AS (
    SELECT payment_type, try_cast(payment_value AS DECIMAL(18,2)) AS amount,
           if(paid_at >= purchased_at, epoch_us(paid_at) - epoch_us(purchased_at), NULL) AS micros
    FROM (SELECT DISTINCT * FROM raw_payments) JOIN accepted USING (order_id)
    WHERE regexp_full_match(payment_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
)
SELECT payment_type, count(*) AS payments, sum(amount)::DECIMAL(28,2) AS amount, count(*) - count(micros) AS untimely,
       ((20000 * count(*) FILTER (micros <= 86400000000) + count(micros)) // nullif(2 * count(micros), 0) * 0.01)
           ::DECIMAL(18,2) AS within_a_day_pct,
       avg(micros) / 3600e6 AS mean_delay_hours
FROM paid
GROUP BY payment_type
