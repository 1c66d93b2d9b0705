WITH acquired AS (
    SELECT channel_id, year_month, count(DISTINCT user_key) AS new_customers
    FROM fact_orders JOIN dim_date USING (date_key)
    SEMI JOIN (SELECT user_key, first_order_date::DATE AS full_date FROM dim_users) USING (user_key, full_date)
    GROUP BY ALL
), in_cents AS (
    SELECT *, (100 * spend_amount)::HUGEINT AS n, 100 * new_customers AS d
    FROM acquired NATURAL JOIN fact_channel_spend NATURAL JOIN dim_marketing_channel
)
SELECT channel_name, year_month, new_customers, spend_amount,
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2) AS cac
FROM in_cents
ORDER BY year_month, cac NULLS LAST, channel_name, new_customers, spend_amount
