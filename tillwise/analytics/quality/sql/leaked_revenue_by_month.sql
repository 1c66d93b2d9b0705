WITH sales AS (
    SELECT year_month, (100 * coalesce(total_payment_value, 0)::DECIMAL(28,2))::HUGEINT AS cents,
           lower(trim(order_status, ' ')) IN ('canceled', 'unavailable') AS leaks
    FROM fact_orders JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), months AS (
    SELECT year_month, sum(cents) AS reported, count(*) FILTER (leaks) AS leaked_orders,
           sum(if(leaks, cents, 0)) AS leaked
    FROM sales GROUP BY year_month
)
SELECT year_month, (reported * 0.01)::DECIMAL(28,2) AS reported_revenue, leaked_orders,
       (leaked * 0.01)::DECIMAL(28,2) AS leaked_revenue,
       (sign(leaked) * sign(reported) * ((abs(leaked) * 20000 + abs(reported)) // nullif(2 * abs(reported), 0))
           * 0.01)::DECIMAL(18,2) AS leaked_pct
FROM months
ORDER BY year_month
