-- uses: wide
SELECT seller_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS seller_customers,
       CAST((SELECT count(DISTINCT customer_id) FROM wide) AS BIGINT) AS all_customers
FROM wide WHERE seller_id IS NOT NULL GROUP BY 1
