WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), months AS (
    SELECT year_month, channel_id, count(*) AS orders, sum(total_payment_value)::DECIMAL(28,2) AS revenue
    FROM sales GROUP BY ALL
), booked AS (
    SELECT channel_id, year_month, sum(spend_amount)::DECIMAL(28,2) AS spend FROM fact_channel_spend GROUP BY ALL
), in_cents AS (
    SELECT *, (10000 * (revenue - spend))::HUGEINT AS n, (100 * revenue)::HUGEINT AS d FROM months NATURAL JOIN booked
)
SELECT channel_id, year_month, (revenue - spend)::DECIMAL(28,2) AS margin,
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2) AS margin_pct
FROM in_cents
