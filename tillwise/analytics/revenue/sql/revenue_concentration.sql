WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), spent AS (
    SELECT year(order_date)::INT AS order_year, sum(total_payment_value) AS amount
    FROM sales GROUP BY order_year, user_key HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY amount DESC) - 1 AS ahead,
           count(*) OVER (PARTITION BY order_year) AS n
    FROM spent
)
SELECT order_year, count(*) AS customers, sum(amount)::DECIMAL(28,2) AS revenue,
       sum((n - 1 - 2 * ahead) / n * amount) / sum(amount) AS gini,
       sum(greatest(0, least(1, n / 100 - ahead)) * amount) / sum(amount) AS top_1_pct_share,
       sum(greatest(0, least(1, n / 10 - ahead)) * amount) / sum(amount) AS top_10_pct_share
FROM ranked
GROUP BY order_year
