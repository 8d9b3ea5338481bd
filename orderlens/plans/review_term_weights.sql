WITH docs AS (
  SELECT DISTINCT review_id, order_id, review_comment_message AS msg FROM order_reviews WHERE review_comment_message IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT review_id, order_id FROM docs)),
tf AS (
  SELECT review_id, order_id, term, count(*) AS tf
  FROM (SELECT review_id, order_id, unnest(regexp_extract_all(lower(msg), '[\p{L}\p{N}_]{2,}')) AS term FROM docs)
  GROUP BY 1, 2, 3),
idf AS (SELECT term, ln((1 + (SELECT n FROM n)) / (1 + count(*))) + 1 AS idf FROM tf GROUP BY 1)
SELECT review_id, order_id, tf.term,
       round(tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY review_id, order_id)), 6) AS weight
FROM tf JOIN idf ON tf.term = idf.term
