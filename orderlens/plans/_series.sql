-- uses: wide
-- Monthly sales series with the previous observed month, and the forecast rows.
monthly AS (
  SELECT seller_id, product_category_name_english AS category,
         CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, sum(price) AS s
  FROM wide WHERE seller_id IS NOT NULL AND product_category_name_english IS NOT NULL AND price IS NOT NULL
  GROUP BY 1, 2, 3),
lagged AS (
  SELECT *, lag(s) OVER (PARTITION BY seller_id, category ORDER BY month) AS p FROM monthly),
series AS (
  SELECT seller_id, category, month, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_of_year,
         CAST(s AS DOUBLE) AS monthly_sales, CAST(p AS DOUBLE) AS previous_month_sales, s AS sales_dec
  FROM lagged WHERE p IS NOT NULL),
cat_totals AS (
  SELECT category, sum(sales_dec) AS total FROM series GROUP BY 1),
kept AS (
  SELECT * FROM series WHERE category IN (SELECT category FROM cat_totals WHERE total >= 1000)),
feat AS (
  SELECT seller_id, category, month, monthly_sales, previous_month_sales,
         (previous_month_sales - (SELECT avg(previous_month_sales) FROM kept))
           / coalesce(nullif((SELECT stddev_pop(previous_month_sales) FROM kept), 0), 1) AS scaled_previous,
         (year - (SELECT avg(year) FROM kept)) / coalesce(nullif((SELECT stddev_pop(year) FROM kept), 0), 1) AS scaled_year,
         (month_of_year - (SELECT avg(month_of_year) FROM kept))
           / coalesce(nullif((SELECT stddev_pop(month_of_year) FROM kept), 0), 1) AS scaled_month,
         sales_dec
  FROM kept)
