-- uses: series
WITH per AS (
  SELECT seller_id, category, sum(sales_dec) AS total FROM feat GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY total DESC, category) AS rn FROM per),
placed AS (
  SELECT seller_id, CASE WHEN rn <= 10 THEN rn ELSE 11 END AS position,
         CASE WHEN rn <= 10 THEN category ELSE 'Other' END AS category, total FROM ranked
  UNION ALL
  SELECT DISTINCT seller_id, 11, 'Other', 0 FROM per),
rows AS (
  SELECT seller_id, position, category, sum(total) AS s FROM placed GROUP BY 1, 2, 3)
SELECT seller_id, CAST(position AS INTEGER) AS position, category, CAST(s AS DOUBLE) AS sales,
       CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY seller_id) AS DOUBLE) AS share
FROM rows
