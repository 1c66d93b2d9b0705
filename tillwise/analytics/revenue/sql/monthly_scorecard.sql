WITH sales AS (
    SELECT DISTINCT o.*, year_month, year_month = min(year_month) OVER (PARTITION BY user_key) AS is_new
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), sold AS (
    SELECT year_month, count(*) AS orders, count(DISTINCT user_key) FILTER (is_new) AS won,
           (100 * sum(total_payment_value))::HUGEINT AS earned
    FROM sales GROUP BY ALL
), visited AS (
    SELECT strftime(stage_timestamp, '%Y-%m') AS year_month, count(DISTINCT session_id) AS sessions FROM fact_events
    WHERE stage = 'session_start' AND session_id IS NOT NULL AND stage_timestamp IS NOT NULL GROUP BY ALL
), booked AS (
    SELECT year_month, (100 * sum(spend_amount))::HUGEINT AS spent FROM fact_channel_spend GROUP BY ALL
), earlier AS (
    SELECT (year_month[:4]::INT + 1) || year_month[5:] AS year_month, earned AS base FROM sold
)
SELECT year_month, coalesce(sessions, 0) AS sessions, coalesce(orders, 0) AS orders, coalesce(won, 0) AS new_customers,
       (earned::BIGINT * 0.01)::DECIMAL(28,2) AS revenue, (spent::BIGINT * 0.01)::DECIMAL(28,2) AS spend,
       (sign(spent) * ((2 * abs(spent) + won) // nullif(2 * won, 0))::BIGINT * 0.01)::DECIMAL(18,2) AS blended_cac,
       (sign(earned) * sign(spent) * ((200 * abs(earned) + abs(spent)) // nullif(2 * abs(spent), 0))::BIGINT * 0.01)
           ::DECIMAL(18,2) AS blended_roas,
       (sign(earned - base) * sign(base)
           * ((20000 * abs(earned - base) + abs(base)) // nullif(2 * abs(base), 0))::BIGINT * 0.01)
           ::DECIMAL(18,2) AS revenue_growth_pct
FROM sold FULL JOIN visited USING (year_month) FULL JOIN booked USING (year_month) LEFT JOIN earlier USING (year_month)
