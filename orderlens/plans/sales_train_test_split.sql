-- uses: series
WITH k AS (
  SELECT seller_id, category, month, seller_id || '|' || category || '|' || strftime(month, '%Y-%m-%d') AS key FROM feat),
r AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || key), key) AS rn, count(*) OVER () AS n FROM k)
SELECT seller_id, category, month, rn <= ceil(0.2 * n) AS is_test FROM r
