-- uses: wide
SELECT category, sales, ln(1 + sales) AS log_sales FROM (
  SELECT product_category_name_english AS category, CAST(coalesce(sum(price), 0) AS DOUBLE) AS sales
  FROM wide WHERE product_category_name_english IS NOT NULL GROUP BY 1)
