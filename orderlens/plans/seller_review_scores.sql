SELECT l.seller_id, CAST(count(r.order_id) AS BIGINT) AS reviews, avg(r.review_score) AS mean_score
FROM (SELECT DISTINCT order_id, seller_id FROM order_lines WHERE seller_id IS NOT NULL) l
LEFT JOIN (SELECT DISTINCT * FROM order_reviews) r ON l.order_id = r.order_id
GROUP BY 1
