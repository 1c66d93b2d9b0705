WITH totals AS (
    SELECT channel_name, channel_type, revenue::DECIMAL(28,2) AS revenue, spent::DECIMAL(28,2) AS total_spend,
           (100 * revenue)::HUGEINT AS n, (100 * spent)::HUGEINT AS d
    FROM dim_marketing_channel
    NATURAL JOIN (SELECT channel_id, sum(spend_amount) AS spent FROM fact_channel_spend GROUP BY ALL)
    NATURAL JOIN (
        SELECT channel_id, sum(total_payment_value) AS revenue FROM fact_orders
        WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY ALL
    )
)
SELECT * EXCLUDE (n, d),
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2) AS roas
FROM totals
ORDER BY roas DESC NULLS LAST, channel_name, channel_type, revenue NULLS FIRST
