-- Typed orders: missing-value spellings to null, dates parsed from yyyy-MM-dd HH:mm:ss.
typed_text AS (
  SELECT order_id, customer_id, order_status,
         CASE WHEN order_purchase_timestamp IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_purchase_timestamp END AS p_txt,
         CASE WHEN order_approved_at IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_approved_at END AS a_txt,
         CASE WHEN order_delivered_carrier_date IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_delivered_carrier_date END AS c_txt,
         CASE WHEN order_delivered_customer_date IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_delivered_customer_date END AS d_txt,
         CASE WHEN order_estimated_delivery_date IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_estimated_delivery_date END AS e_txt
  FROM shop_orders),
typed_all AS (
  SELECT order_id, customer_id, order_status,
         p_txt, a_txt, c_txt, e_txt,
         CASE WHEN regexp_full_match(p_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(p_txt, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
         CASE WHEN regexp_full_match(a_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(a_txt, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
         CASE WHEN regexp_full_match(c_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(c_txt, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
         d_txt AS order_delivered_customer_date,
         CASE WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
  FROM typed_text),
typed AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM typed_all WHERE order_purchase_timestamp IS NOT NULL)
