WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), gaps AS (
    SELECT month, date_diff('month', lag(month) OVER (PARTITION BY user_key ORDER BY month), month) AS gap
    FROM (SELECT DISTINCT user_key, date_trunc('month', order_date)::DATE AS month FROM sales)
)
SELECT month, count(*) AS buyers, count(*) FILTER (gap IS NULL) AS new_buyers,
       count(*) FILTER (gap = 1) AS retained_buyers, count(*) FILTER (gap > 1) AS returning_buyers
FROM gaps
GROUP BY month
ORDER BY month
