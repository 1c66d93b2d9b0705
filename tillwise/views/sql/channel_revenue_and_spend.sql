SELECT channel_id, sum(total_payment_value)::DECIMAL(28,2) AS revenue, total_spend
FROM fact_orders NATURAL JOIN (
    SELECT channel_id, sum(spend_amount)::DECIMAL(28,2) AS total_spend FROM fact_channel_spend GROUP BY ALL
)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
