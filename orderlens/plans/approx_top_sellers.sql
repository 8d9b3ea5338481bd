SELECT CAST(row_number() OVER (ORDER BY lines DESC, seller_id) AS INTEGER) AS rank, seller_id, lines
FROM (SELECT seller_id, CAST(count(*) AS BIGINT) AS lines FROM order_lines WHERE seller_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
