-- uses: wide
SELECT seller_id, product_category_name_english AS category, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       CAST(sum(price) AS DOUBLE) AS monthly_sales, CAST(count(*) AS BIGINT) AS lines
FROM wide WHERE seller_id IS NOT NULL AND product_category_name_english IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2, 3
