WITH sales AS (
    SELECT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), months AS (
    SELECT year_month, count(*) AS orders, sum(total_payment_value)::DECIMAL(28,2) AS revenue,
           (100 * revenue)::HUGEINT AS n, 100 * count(total_payment_value) AS d
    FROM sales GROUP BY year_month
), means AS (
    SELECT * EXCLUDE (n, d),
           (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2) AS aov
    FROM months
), frames AS (
    SELECT *, (100 * sum(aov) OVER recent)::HUGEINT AS n, 100 * count(aov) OVER recent AS d
    FROM means
    WINDOW recent AS (ORDER BY year_month ROWS 2 PRECEDING)
)
SELECT * EXCLUDE (n, d),
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2)
           AS aov_3mo_moving_avg
FROM frames
ORDER BY year_month
