-- uses: wide
SELECT seller_id, sales, ln(1 + sales) AS log_sales FROM (
  SELECT seller_id, CAST(coalesce(sum(price), 0) AS DOUBLE) AS sales
  FROM wide WHERE seller_id IS NOT NULL GROUP BY 1)
