-- uses: wide
-- Category and seller vectors (term weights + standardised mean price and freight).
cats AS (
  SELECT DISTINCT product_category_name_english AS category FROM wide WHERE product_category_name_english IS NOT NULL),
cat_tf AS (
  SELECT category, term, count(*) AS tf
  FROM (SELECT category, unnest(regexp_extract_all(lower(category), '[\p{L}\p{N}_]{2,}')) AS term FROM cats)
  GROUP BY 1, 2),
cat_idf AS (
  SELECT term, ln((1 + (SELECT count(*) FROM cats)) / (1 + count(*))) + 1 AS idf FROM cat_tf GROUP BY 1),
cat_terms AS (
  SELECT category, 'term:' || t.term AS feature,
         tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY category)) AS value
  FROM cat_tf t JOIN cat_idf i ON t.term = i.term),
cat_means AS (
  SELECT product_category_name_english AS category,
         CAST(sum(price) AS DOUBLE) / count(price) AS mp, CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS mf
  FROM wide WHERE product_category_name_english IS NOT NULL GROUP BY 1),
scaler AS (
  SELECT avg(mp) AS a_p, coalesce(nullif(stddev_pop(mp), 0), 1) AS s_p,
         avg(mf) AS a_f, coalesce(nullif(stddev_pop(mf), 0), 1) AS s_f FROM cat_means),
cat_vec AS (
  SELECT category, feature, value FROM cat_terms
  UNION ALL SELECT category, 'price', (mp - a_p) / s_p FROM cat_means, scaler
  UNION ALL SELECT category, 'freight', (mf - a_f) / s_f FROM cat_means, scaler),
sel_cats AS (
  SELECT DISTINCT seller_id, product_category_name_english AS category FROM wide
  WHERE seller_id IS NOT NULL AND product_category_name_english IS NOT NULL),
sel_tf AS (
  SELECT seller_id, term, count(*) AS tf
  FROM (SELECT seller_id, unnest(regexp_extract_all(lower(category), '[\p{L}\p{N}_]{2,}')) AS term FROM sel_cats)
  GROUP BY 1, 2),
sel_terms AS (
  SELECT seller_id, 'term:' || t.term AS feature,
         tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY seller_id)) AS value
  FROM sel_tf t JOIN cat_idf i ON t.term = i.term),
sel_means AS (
  SELECT seller_id, CAST(sum(price) AS DOUBLE) / count(price) AS mp, CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS mf
  FROM wide WHERE seller_id IS NOT NULL GROUP BY 1),
sel_vec AS (
  SELECT seller_id, feature, value FROM sel_terms
  UNION ALL SELECT seller_id, 'price', (mp - a_p) / s_p FROM sel_means, scaler
  UNION ALL SELECT seller_id, 'freight', (mf - a_f) / s_f FROM sel_means, scaler)
