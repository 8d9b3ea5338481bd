WITH zips AS (
  SELECT *, CASE WHEN geolocation_zip_code_prefix IS NULL OR geolocation_lat IS NULL OR geolocation_lng IS NULL THEN 'null' END AS reason
  FROM zip_points),
sellers AS (
  SELECT *, CASE WHEN seller_id IS NULL THEN 'null'
                 WHEN seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zips WHERE reason IS NULL) THEN 'parent' END AS reason
  FROM shop_sellers),
people AS (
  SELECT *, CASE WHEN customer_id IS NULL OR customer_unique_id IS NULL OR customer_zip_code_prefix IS NULL OR customer_city IS NULL OR customer_state IS NULL THEN 'null'
                 WHEN customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zips WHERE reason IS NULL) THEN 'parent' END AS reason
  FROM buyers),
products AS (
  SELECT *, CASE WHEN product_id IS NULL OR product_category_name IS NULL THEN 'null' END AS reason FROM catalog_products),
purchases AS (
  SELECT *, CASE WHEN order_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL THEN 'null'
                 WHEN customer_id NOT IN (SELECT customer_id FROM people WHERE reason IS NULL) THEN 'parent' END AS reason
  FROM shop_orders),
judged AS (
  SELECT 'zip_points' AS table_name, '' AS key_value, reason FROM zips WHERE reason IS NOT NULL
  UNION ALL SELECT 'shop_sellers', coalesce(seller_id, ''), reason FROM sellers
  UNION ALL SELECT 'buyers', coalesce(customer_id, ''), reason FROM people
  UNION ALL SELECT 'catalog_products', coalesce(product_id, ''), reason FROM products
  UNION ALL SELECT 'shop_orders', coalesce(order_id, ''), reason FROM purchases
  UNION ALL SELECT 'order_lines', concat_ws('|', order_id, order_item_id),
    CASE WHEN order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price IS NULL OR freight_value IS NULL THEN 'null'
         WHEN order_id NOT IN (SELECT order_id FROM purchases WHERE reason IS NULL)
           OR product_id NOT IN (SELECT product_id FROM products WHERE reason IS NULL)
           OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE reason IS NULL) THEN 'parent' END
  FROM order_lines
  UNION ALL SELECT 'order_payments', concat_ws('|', order_id, payment_sequential),
    CASE WHEN order_id IS NULL OR payment_sequential IS NULL OR payment_type IS NULL OR payment_installments IS NULL OR payment_value IS NULL THEN 'null'
         WHEN order_id NOT IN (SELECT order_id FROM purchases WHERE reason IS NULL) THEN 'parent' END
  FROM order_payments
  UNION ALL SELECT 'order_reviews', coalesce(review_id, ''),
    CASE WHEN review_id IS NULL OR order_id IS NULL OR review_score IS NULL OR review_creation_date IS NULL THEN 'null'
         WHEN order_id NOT IN (SELECT order_id FROM purchases WHERE reason IS NULL) THEN 'parent' END
  FROM order_reviews),
counted AS (
  SELECT table_name, key_value, coalesce(reason, 'key') AS reason, count(*) - CASE WHEN reason IS NULL THEN 1 ELSE 0 END AS rows
  FROM judged GROUP BY table_name, key_value, judged.reason)
SELECT table_name, key_value, reason, rows FROM counted WHERE rows > 0
