SELECT 'buyers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_unique_id' AS column_name, CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS null_rows FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS null_rows FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_city' AS column_name, CAST(count(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS null_rows FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_state' AS column_name, CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS null_rows FROM buyers
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS null_rows FROM shop_orders
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(count(*) FILTER (WHERE payment_sequential IS NULL) AS BIGINT) AS null_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(count(*) FILTER (WHERE payment_installments IS NULL) AS BIGINT) AS null_rows FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS null_rows FROM order_payments
UNION ALL
SELECT 'catalog_products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM catalog_products
UNION ALL
SELECT 'catalog_products' AS table_name, 'product_category_name' AS column_name, CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_rows FROM catalog_products
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CAST(count(*) FILTER (WHERE review_score IS NULL) AS BIGINT) AS null_rows FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(count(*) FILTER (WHERE review_creation_date IS NULL) AS BIGINT) AS null_rows FROM order_reviews
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'seller_id' AS column_name, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'freight_value' AS column_name, CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS null_rows FROM order_lines
UNION ALL
SELECT 'zip_points' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS null_rows FROM zip_points
UNION ALL
SELECT 'zip_points' AS table_name, 'geolocation_lat' AS column_name, CAST(count(*) FILTER (WHERE geolocation_lat IS NULL) AS BIGINT) AS null_rows FROM zip_points
UNION ALL
SELECT 'zip_points' AS table_name, 'geolocation_lng' AS column_name, CAST(count(*) FILTER (WHERE geolocation_lng IS NULL) AS BIGINT) AS null_rows FROM zip_points
UNION ALL
SELECT 'shop_sellers' AS table_name, 'seller_id' AS column_name, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_rows FROM shop_sellers
