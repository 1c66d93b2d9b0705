SELECT channel_id,
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2) AS aov
FROM (
    SELECT channel_id, (100 * sum(total_payment_value))::HUGEINT AS n, 100 * count(total_payment_value) AS d
    FROM fact_orders JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY ALL
)
