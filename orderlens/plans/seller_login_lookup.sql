SELECT l.login_id, l.seller_id, CASE WHEN s.seller_id IS NULL THEN 'unknown_seller' ELSE 'ok' END AS status
FROM (SELECT login_id, arg_max(seller_id, load_pos) AS seller_id FROM seller_logins GROUP BY 1) l
LEFT JOIN (SELECT DISTINCT seller_id FROM shop_sellers) s ON l.seller_id = s.seller_id
