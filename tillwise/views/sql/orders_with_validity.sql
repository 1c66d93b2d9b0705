SELECT *, order_status NOT IN ('canceled', 'unavailable') AS is_valid FROM fact_orders
