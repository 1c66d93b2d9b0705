WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), sold AS (
    SELECT product_key, date_trunc('month', order_date)::DATE AS month_start, count(*) AS units, avg(price) AS price
    FROM (SELECT DISTINCT * FROM fact_order_items) JOIN sales USING (order_id)
    WHERE price > 0 AND product_key IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT b.month_start, sum(b.units)::BIGINT AS units, count(a.units) AS matched_products,
           sqrt(sum(a.units * b.price) / sum(a.units * a.price)
                * sum(b.units * b.price) FILTER (a.units > 0) / sum(b.units * a.price)) AS price_ratio
    FROM sold b LEFT JOIN sold a ON a.product_key = b.product_key AND a.month_start + INTERVAL 1 MONTH = b.month_start
    GROUP BY b.month_start
)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (ORDER BY month_start) AS price_index FROM months
