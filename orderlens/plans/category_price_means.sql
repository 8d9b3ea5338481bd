-- uses: wide
SELECT product_category_name_english AS category,
       CAST(sum(price) AS DOUBLE) / count(price) AS mean_price,
       CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS mean_freight,
       CAST(count(*) AS BIGINT) AS lines
FROM wide WHERE product_category_name_english IS NOT NULL GROUP BY 1
