WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_key))::DATE AS cohort_month,
           datediff('month', cohort_month, order_date) AS months_since
    FROM sales
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_key) AS cohort_size FROM placed GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(order_date) FROM sales))))
               AS months_since
    FROM cohorts
), cells AS (
    SELECT cohort_month, months_since::INT AS months_since, cohort_size, count(DISTINCT user_key) AS active_customers,
           coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS revenue
    FROM grid LEFT JOIN placed USING (cohort_month, months_since)
    GROUP BY ALL
), in_cents AS (
    SELECT *, (100 * sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::HUGEINT AS n,
           100 * cohort_size AS d
    FROM cells
)
SELECT * EXCLUDE (n, d),
       ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18,2) AS retention_pct,
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2)
           AS revenue_per_customer_to_date
FROM in_cents
