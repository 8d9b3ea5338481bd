SELECT CAST(row_number() OVER (ORDER BY order_id, payment_sequential, payment_type, payment_installments, payment_value) AS BIGINT) AS payment_id,
       order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments
