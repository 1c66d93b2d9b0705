SELECT order_id, total_payment_value, ['refund', 'free', 'paid'][2 + sign(total_payment_value)] AS payment_class
FROM fact_orders
