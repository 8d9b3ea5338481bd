-- uses: typed
-- The denormalised order-line table.
geo AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM zip_points WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
eng AS (
  SELECT p.product_id, c.product_category_name_english
  FROM catalog_products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name),
wide AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state,
         l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value,
         s.seller_zip_code_prefix, s.seller_city, s.seller_state, eng.product_category_name_english,
         gs.lat AS seller_lat, gs.lng AS seller_lng, gc.lat AS customer_lat, gc.lng AS customer_lng,
         CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_purchase_year,
         CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_purchase_month,
         strftime(o.order_purchase_timestamp, '%Y%m') AS order_purchase_year_month
  FROM typed o
  LEFT JOIN (SELECT DISTINCT * FROM buyers) b ON o.customer_id = b.customer_id
  LEFT JOIN (SELECT DISTINCT * FROM order_lines) l ON o.order_id = l.order_id
  LEFT JOIN shop_sellers s ON l.seller_id = s.seller_id
  LEFT JOIN eng ON l.product_id = eng.product_id
  LEFT JOIN geo gs ON s.seller_zip_code_prefix = gs.zip
  LEFT JOIN geo gc ON b.customer_zip_code_prefix = gc.zip)
