SELECT * FROM (
    SELECT DISTINCT ON (customer_state)
           customer_state, category_name AS top_category, sum(price)::DECIMAL(28,2) AS revenue
    FROM fact_order_items NATURAL JOIN dim_products NATURAL JOIN dim_users
    GROUP BY ALL
    ORDER BY customer_state, revenue DESC NULLS FIRST, top_category NULLS LAST
)
ORDER BY revenue DESC NULLS FIRST, customer_state NULLS LAST
LIMIT 15
