WITH sales AS (
    SELECT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), pauses AS (
    SELECT date_trunc('month', order_date)::DATE AS cohort_month, lead(order_date) OVER history - order_date AS pause
    FROM sales
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date)
)
SELECT cohort_month, n AS orders, lost AS churned_after,
       ((20000 * lost + n) // (2 * n) * 0.01)::DECIMAL(18,2) AS churn_rate_pct
FROM (SELECT cohort_month, count(*) AS n, count(*) - count(*) FILTER (pause <= 180) AS lost FROM pauses GROUP BY ALL)
ORDER BY cohort_month
