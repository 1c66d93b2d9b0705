SELECT order_id, line_no, category_name, customer_state, price
FROM fact_order_items NATURAL JOIN dim_products NATURAL JOIN dim_users
