-- uses: typed
SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = t.order_id)
