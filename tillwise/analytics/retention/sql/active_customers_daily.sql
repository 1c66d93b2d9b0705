WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS as_of_date FROM sales
)
SELECT as_of_date,
       count(DISTINCT user_key) FILTER (order_date = as_of_date) AS customers_today,
       count(DISTINCT user_key) FILTER (order_date >= as_of_date - 30) AS customers_30d,
       count(DISTINCT user_key) AS customers_180d
FROM days LEFT JOIN sales ON order_date BETWEEN as_of_date - 180 AND as_of_date
GROUP BY as_of_date
