-- uses: wide
SELECT seller_id, category, CAST(s AS DOUBLE) AS sales,
       CASE WHEN sum(s) OVER (PARTITION BY seller_id) = 0 THEN NULL
            ELSE CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY seller_id) AS DOUBLE) END AS share
FROM (SELECT seller_id, product_category_name_english AS category, sum(price) AS s
      FROM wide WHERE seller_id IS NOT NULL AND product_category_name_english IS NOT NULL GROUP BY 1, 2)
