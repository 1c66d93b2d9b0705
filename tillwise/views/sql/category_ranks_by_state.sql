SELECT *, row_number() OVER best_first::INT AS category_rank
FROM (
    SELECT customer_state, category_name, sum(price)::DECIMAL(28,2) AS revenue
    FROM fact_order_items NATURAL JOIN dim_products NATURAL JOIN dim_users
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY customer_state ORDER BY revenue DESC NULLS FIRST, category_name NULLS LAST)
