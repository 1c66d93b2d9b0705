SELECT * FROM fact_order_items
