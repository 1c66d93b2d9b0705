SELECT grouping(customer_state) = 0 AS by_state, grouping(category_name) = 0 AS by_category,
       grouping(year_month) = 0 AS by_month, customer_state, category_name, year_month,
       count(*) AS line_count, count(DISTINCT user_key) AS customers, sum(price)::DECIMAL(28,2) AS revenue
FROM fact_order_items NATURAL JOIN dim_products NATURAL JOIN dim_users
LEFT JOIN (SELECT DISTINCT order_id, year_month FROM fact_orders JOIN dim_date USING (date_key)) USING (order_id)
GROUP BY CUBE (customer_state, category_name, year_month)
HAVING count(*) > 0
