WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), sided AS (
    SELECT *, (100 * total_payment_value::DECIMAL(28,2))::HUGEINT AS cents,
           date_diff('quarter', order_date, (SELECT max(full_date) + 1 FROM dim_date)) AS quarters_ago
    FROM sales
), channels AS (
    SELECT channel_id,
           count(*) FILTER (quarters_ago = 1) AS orders,
           count(DISTINCT user_key) FILTER (quarters_ago = 1) AS buyers,
           coalesce(sum(cents) FILTER (quarters_ago = 1), 0) AS now,
           count(cents) FILTER (quarters_ago = 1) AS paid_now,
           count(*) FILTER (quarters_ago = 5) AS orders_year_before,
           count(DISTINCT user_key) FILTER (quarters_ago = 5) AS buyers_year_before,
           coalesce(sum(cents) FILTER (quarters_ago = 5), 0) AS earlier,
           count(cents) FILTER (quarters_ago = 5) AS paid_earlier,
           now - earlier AS gain
    FROM sided WHERE quarters_ago IN (1, 5)
    GROUP BY channel_id
)
SELECT channel_id, orders, buyers, (now * 0.01)::DECIMAL(28,2) AS revenue,
       (sign(now) * ((2 * abs(now) + paid_now) // nullif(2 * paid_now, 0)) * 0.01)::DECIMAL(18,2) AS aov,
       orders_year_before, buyers_year_before, (earlier * 0.01)::DECIMAL(28,2) AS revenue_year_before,
       (sign(earlier) * ((2 * abs(earlier) + paid_earlier) // nullif(2 * paid_earlier, 0)) * 0.01)::DECIMAL(18,2)
           AS aov_year_before,
       (sign(gain) * sign(earlier) * ((abs(gain) * 20000 + abs(earlier)) // nullif(2 * abs(earlier), 0))
           * 0.01)::DECIMAL(18,2) AS revenue_growth_pct
FROM channels
