SELECT customer_state, category_name, sum(price)::DECIMAL(28,2) AS revenue
FROM fact_order_items NATURAL JOIN dim_products NATURAL JOIN dim_users
GROUP BY ALL
