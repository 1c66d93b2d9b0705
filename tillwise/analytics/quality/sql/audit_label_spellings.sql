WITH labels AS (
    SELECT 'order_status' AS column_name, order_status AS spelling, coalesce(total_payment_value, 0) AS amount
    FROM fact_orders
    UNION ALL SELECT 'stage', stage, NULL FROM fact_events
    UNION ALL SELECT 'customer_state', customer_state, coalesce(sum(price), 0)
    FROM dim_users LEFT JOIN fact_order_items USING (user_key) GROUP BY user_key, customer_state
    UNION ALL SELECT 'category_name', category_name, coalesce(sum(price), 0)
    FROM dim_products LEFT JOIN fact_order_items USING (product_key) GROUP BY product_key, category_name
)
SELECT column_name, spelling, count(*) AS row_count,
       first(spelling) OVER (
           PARTITION BY column_name, nfc_normalize(lower(trim(spelling, ' '))) ORDER BY count(*) DESC, spelling
       ) AS usual_spelling,
       sum(amount)::DECIMAL(28,2) AS amount,
       column_name = 'order_status' AND lower(trim(spelling, ' ')) IN ('canceled', 'unavailable')
           AND spelling NOT IN ('canceled', 'unavailable') AS leaks_revenue
FROM labels WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
