SELECT
  CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE order_id END AS order_id,
  CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE customer_id END AS customer_id,
  CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE order_status END AS order_status,
  CASE WHEN order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE order_purchase_timestamp END AS order_purchase_timestamp,
  CASE WHEN order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE order_approved_at END AS order_approved_at,
  CASE WHEN order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE order_delivered_carrier_date END AS order_delivered_carrier_date,
  CASE WHEN order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE order_delivered_customer_date END AS order_delivered_customer_date,
  CASE WHEN order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE order_estimated_delivery_date END AS order_estimated_delivery_date
FROM shop_orders
