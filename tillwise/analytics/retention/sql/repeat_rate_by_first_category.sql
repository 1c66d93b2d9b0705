WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), firsts AS (
    SELECT * RENAME (order_date AS first_order_date), lead(order_date) OVER history AS second_order_date,
           max(order_date) OVER () - order_date AS days_observed
    FROM sales
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date, order_id)
    QUALIFY row_number() OVER history = 1
), counts AS (
    SELECT category_name, count(DISTINCT f.user_key) AS n,
           count(DISTINCT f.user_key) FILTER (second_order_date - first_order_date <= 180) AS kept
    FROM firsts f JOIN fact_order_items USING (order_id) JOIN dim_products USING (product_key)
    WHERE days_observed >= 180
    GROUP BY category_name
)
SELECT category_name, n AS eligible_customers, kept AS repeat_customers,
       ((20000 * kept + n) // (2 * n) * 0.01)::DECIMAL(18,2) AS repeat_rate_180d_pct
FROM counts
