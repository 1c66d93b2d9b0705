WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), spent AS (
    SELECT user_key, date_trunc('month', order_date)::DATE AS month_start,
           coalesce(sum(total_payment_value), 0) AS amount
    FROM sales GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM spent
), compared AS (
    SELECT month_start, amount, earlier, month_start = min(month_start) OVER (PARTITION BY user_key) AS is_first
    FROM spent
    FULL JOIN (SELECT user_key, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, amount AS earlier FROM spent)
        USING (user_key, month_start)
), sums AS (
    SELECT month_start,
           sum(earlier) AS opening_revenue,
           sum(amount) FILTER (is_first) AS new_revenue,
           sum(amount) FILTER (earlier IS NULL AND NOT is_first) AS returning_revenue,
           sum(amount - earlier) FILTER (amount > earlier) AS expansion_revenue,
           sum(amount - earlier) FILTER (amount < earlier) AS contraction_revenue,
           sum(-earlier) FILTER (amount IS NULL) AS lost_revenue,
           sum(amount) AS closing_revenue
    FROM calendar LEFT JOIN compared USING (month_start)
    GROUP BY month_start
)
SELECT month_start, coalesce(COLUMNS('.*_revenue'), 0)::DECIMAL(28,2) FROM sums
