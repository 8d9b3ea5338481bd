SELECT 'shop_orders.customer_id->buyers.customer_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS orphan_keys
FROM shop_orders c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'order_lines.order_id->shop_orders.order_id', count(*), count(DISTINCT order_id)
FROM order_lines c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_lines.product_id->catalog_products.product_id', count(*), count(DISTINCT product_id)
FROM order_lines c WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'order_lines.seller_id->shop_sellers.seller_id', count(*), count(DISTINCT seller_id)
FROM order_lines c WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_sellers p WHERE p.seller_id = c.seller_id)
UNION ALL
SELECT 'order_reviews.order_id->shop_orders.order_id', count(*), count(DISTINCT order_id)
FROM order_reviews c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_payments.order_id->shop_orders.order_id', count(*), count(DISTINCT order_id)
FROM order_payments c WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'buyers.customer_zip_code_prefix->zip_points.geolocation_zip_code_prefix', count(*), count(DISTINCT customer_zip_code_prefix)
FROM buyers c WHERE customer_zip_code_prefix IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zip_points p WHERE p.geolocation_zip_code_prefix = c.customer_zip_code_prefix)
UNION ALL
SELECT 'shop_sellers.seller_zip_code_prefix->zip_points.geolocation_zip_code_prefix', count(*), count(DISTINCT seller_zip_code_prefix)
FROM shop_sellers c WHERE seller_zip_code_prefix IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zip_points p WHERE p.geolocation_zip_code_prefix = c.seller_zip_code_prefix)
