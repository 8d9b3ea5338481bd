-- uses: wide
seller_pts AS (
  SELECT seller_id, max(seller_lat) AS seller_lat, max(seller_lng) AS seller_lng
  FROM wide WHERE seller_id IS NOT NULL AND seller_lat IS NOT NULL AND seller_lng IS NOT NULL
  GROUP BY 1),
routes AS (
  SELECT seller_id, order_id, order_item_id, customer_id, seller_lat, seller_lng, customer_lat, customer_lng
  FROM wide WHERE seller_id IS NOT NULL AND seller_lat IS NOT NULL AND seller_lng IS NOT NULL
    AND customer_lat IS NOT NULL AND customer_lng IS NOT NULL)
