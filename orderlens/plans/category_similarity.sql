-- uses: catvec
WITH cn AS (SELECT category, sqrt(sum(value * value)) AS nrm FROM cat_vec GROUP BY 1),
sn AS (SELECT seller_id, sqrt(sum(value * value)) AS nrm FROM sel_vec GROUP BY 1),
cc AS (
  SELECT 'category' AS left_kind, a.category AS left_id, b.category AS right_category, sum(a.value * b.value) AS dot
  FROM cat_vec a JOIN cat_vec b ON a.feature = b.feature GROUP BY 1, 2, 3),
sc AS (
  SELECT 'seller' AS left_kind, a.seller_id AS left_id, b.category AS right_category, sum(a.value * b.value) AS dot
  FROM sel_vec a JOIN cat_vec b ON a.feature = b.feature GROUP BY 1, 2, 3),
cosines AS (
  SELECT cc.left_kind, cc.left_id, cc.right_category,
         CASE WHEN l.nrm = 0 OR r.nrm = 0 THEN 0.0 ELSE dot / (l.nrm * r.nrm) END AS cosine
  FROM cc JOIN cn l ON cc.left_id = l.category JOIN cn r ON cc.right_category = r.category
  UNION ALL
  SELECT sc.left_kind, sc.left_id, sc.right_category,
         CASE WHEN l.nrm = 0 OR r.nrm = 0 THEN 0.0 ELSE dot / (l.nrm * r.nrm) END
  FROM sc JOIN sn l ON sc.left_id = l.seller_id JOIN cn r ON sc.right_category = r.category)
SELECT left_kind, left_id, right_category, cosine, 1 - cosine AS dissimilarity FROM cosines
