SELECT order_id, payment_seq, payment_value,
       if(regexp_full_match(payment_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?'),
          try_cast(payment_value AS DECIMAL(18,2)), NULL) AS amount
FROM raw_payments
