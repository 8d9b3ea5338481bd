SELECT 'buyers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)) AS BIGINT) AS distinct_rows
FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_sellers', seller_id, count(*), count(DISTINCT (seller_id, seller_zip_code_prefix, seller_city, seller_state))
FROM shop_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', order_id, count(*), count(DISTINCT (order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date))
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'catalog_products', product_id, count(*), count(DISTINCT (product_id, product_category_name, product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm))
FROM catalog_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines', order_id || '|' || CAST(order_item_id AS VARCHAR), count(*), count(DISTINCT (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value))
FROM order_lines WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), count(*), count(DISTINCT (order_id, payment_sequential, payment_type, payment_installments, payment_value))
FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews', review_id, count(*), count(DISTINCT (review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp))
FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'category_names', product_category_name, count(*), count(DISTINCT (product_category_name, product_category_name_english))
FROM category_names WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
