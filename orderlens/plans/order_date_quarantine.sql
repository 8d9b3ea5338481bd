-- uses: typed
SELECT order_id, col AS "column", txt AS text FROM (
  SELECT order_id, 'order_purchase_timestamp' AS col, p_txt AS txt, order_purchase_timestamp AS ts FROM typed_all
  UNION ALL SELECT order_id, 'order_approved_at', a_txt, order_approved_at FROM typed_all
  UNION ALL SELECT order_id, 'order_delivered_carrier_date', c_txt, order_delivered_carrier_date FROM typed_all
  UNION ALL SELECT order_id, 'order_estimated_delivery_date', e_txt, order_estimated_delivery_date FROM typed_all)
WHERE txt IS NOT NULL AND ts IS NULL
