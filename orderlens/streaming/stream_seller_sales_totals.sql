SELECT seller_id, CAST(sum(price) AS DECIMAL(18,2)) AS sales, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY seller_id
