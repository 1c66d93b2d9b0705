WITH paid AS (
    SELECT DISTINCT order_id, total_payment_value, true AS has_order FROM fact_orders
), billed AS (
    SELECT order_id, count(*) AS n, sum(price)::DECIMAL(28,2) AS line_total, bool_or(price IS NULL) AS unpriced
    FROM (SELECT DISTINCT * FROM fact_order_items)
    GROUP BY order_id
)
SELECT order_id, total_payment_value, coalesce(n, 0) AS line_count, line_total,
       (total_payment_value - line_total)::DECIMAL(28,2) AS difference,
       CASE WHEN has_order IS NULL THEN 'no_order'
            WHEN n IS NULL THEN 'no_lines'
            WHEN total_payment_value IS NULL OR unpriced THEN 'missing_amount'
            WHEN difference <> 0 THEN 'mismatch' END AS finding
FROM paid FULL JOIN billed USING (order_id)
WHERE finding IS NOT NULL
