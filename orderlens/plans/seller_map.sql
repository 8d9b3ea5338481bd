-- uses: points
SELECT s.seller_id, {'lat': s.seller_lat, 'lng': s.seller_lng} AS seller_point,
       coalesce((SELECT list({'lat': r.customer_lat, 'lng': r.customer_lng} ORDER BY r.customer_lat, r.customer_lng)
                 FROM routes r WHERE r.seller_id = s.seller_id), []) AS customer_points
FROM seller_pts s
