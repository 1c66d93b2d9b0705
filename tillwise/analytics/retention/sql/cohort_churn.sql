WITH sales AS (
    SELECT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), customers AS (
    SELECT list_sort(list(order_date)) AS days FROM sales GROUP BY user_key
), cohorts AS (
    SELECT date_trunc('month', days[1])::DATE AS cohort_month, count(*) AS n,
           count(*) FILTER (days[2] - days[1] <= 180) AS kept
    FROM customers
    WHERE days[1] + 180 <= (SELECT max(order_date) FROM sales)
    GROUP BY ALL
)
SELECT cohort_month, n AS eligible_customers, n - kept AS churned_customers, kept AS repeat_customers,
       ((20000 * (n - kept) + n) // (2 * n) * 0.01)::DECIMAL(18,2) AS churn_rate_pct,
       ((20000 * kept + n) // (2 * n) * 0.01)::DECIMAL(18,2) AS repeat_rate_180d_pct
FROM cohorts
ORDER BY cohort_month
