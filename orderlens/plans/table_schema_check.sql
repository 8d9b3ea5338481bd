WITH declared(table_name, column_name, expected_type, pos) AS (VALUES
  ('shop_orders', 'order_id', 'string', 1), ('shop_orders', 'customer_id', 'string', 2), ('shop_orders', 'order_status', 'string', 3),
  ('shop_orders', 'order_purchase_timestamp', 'string', 4), ('shop_orders', 'order_approved_at', 'string', 5),
  ('shop_orders', 'order_delivered_carrier_date', 'string', 6), ('shop_orders', 'order_delivered_customer_date', 'string', 7),
  ('shop_orders', 'order_estimated_delivery_date', 'string', 8),
  ('order_lines', 'order_id', 'string', 1), ('order_lines', 'order_item_id', 'int', 2), ('order_lines', 'product_id', 'string', 3),
  ('order_lines', 'seller_id', 'string', 4), ('order_lines', 'shipping_limit_date', 'timestamp_ntz', 5),
  ('order_lines', 'price', 'decimal(18,2)', 6), ('order_lines', 'freight_value', 'decimal(18,2)', 7),
  ('buyers', 'customer_id', 'string', 1), ('buyers', 'customer_unique_id', 'string', 2), ('buyers', 'customer_zip_code_prefix', 'int', 3),
  ('buyers', 'customer_city', 'string', 4), ('buyers', 'customer_state', 'string', 5),
  ('shop_sellers', 'seller_id', 'string', 1), ('shop_sellers', 'seller_zip_code_prefix', 'int', 2), ('shop_sellers', 'seller_city', 'string', 3),
  ('shop_sellers', 'seller_state', 'string', 4),
  ('seller_logins', 'login_id', 'string', 1), ('seller_logins', 'seller_id', 'string', 2), ('seller_logins', 'load_pos', 'bigint', 3),
  ('catalog_products', 'product_id', 'string', 1), ('catalog_products', 'product_category_name', 'string', 2),
  ('catalog_products', 'product_name_length', 'int', 3), ('catalog_products', 'product_description_length', 'int', 4),
  ('catalog_products', 'product_photos_qty', 'int', 5), ('catalog_products', 'product_weight_g', 'decimal(10,2)', 6),
  ('catalog_products', 'product_length_cm', 'decimal(10,2)', 7), ('catalog_products', 'product_height_cm', 'decimal(10,2)', 8),
  ('catalog_products', 'product_width_cm', 'decimal(10,2)', 9),
  ('category_names', 'product_category_name', 'string', 1), ('category_names', 'product_category_name_english', 'string', 2),
  ('category_ko', 'product_category_name', 'string', 1), ('category_ko', 'name_ko', 'string', 2),
  ('zip_points', 'geolocation_zip_code_prefix', 'int', 1), ('zip_points', 'geolocation_lat', 'double', 2),
  ('zip_points', 'geolocation_lng', 'double', 3), ('zip_points', 'geolocation_city', 'string', 4), ('zip_points', 'geolocation_state', 'string', 5),
  ('order_reviews', 'review_id', 'string', 1), ('order_reviews', 'order_id', 'string', 2), ('order_reviews', 'review_score', 'int', 3),
  ('order_reviews', 'review_comment_title', 'string', 4), ('order_reviews', 'review_comment_message', 'string', 5),
  ('order_reviews', 'review_creation_date', 'timestamp_ntz', 6), ('order_reviews', 'review_answer_timestamp', 'timestamp_ntz', 7),
  ('order_payments', 'order_id', 'string', 1), ('order_payments', 'payment_sequential', 'int', 2), ('order_payments', 'payment_type', 'string', 3),
  ('order_payments', 'payment_installments', 'int', 4), ('order_payments', 'payment_value', 'decimal(10,2)', 5)),
actual AS (
  SELECT table_name, column_name,
         CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'BIGINT' THEN 'bigint'
              WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', '')) ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns
  WHERE table_name IN ('shop_orders', 'order_lines', 'buyers', 'shop_sellers', 'seller_logins', 'catalog_products',
                       'category_names', 'category_ko', 'zip_points', 'order_reviews', 'order_payments'))
SELECT coalesce(d.table_name, a.table_name) AS table_name, coalesce(d.column_name, a.column_name) AS column_name,
       d.expected_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'missing' WHEN d.expected_type IS NULL THEN 'extra'
            WHEN d.expected_type = a.actual_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM declared d FULL OUTER JOIN actual a ON d.table_name = a.table_name AND d.column_name = a.column_name
