-- uses: wide
WITH bought AS (
  SELECT DISTINCT customer_unique_id AS person, product_id AS item
  FROM wide WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT item, count(*) AS n FROM bought GROUP BY 1),
alike AS (
  SELECT a.item, b.item AS other, count(*) / sqrt(any_value(na.n) * any_value(nb.n)) AS similarity
  FROM bought a JOIN bought b ON a.person = b.person AND a.item <> b.item
  JOIN buyers na ON a.item = na.item JOIN buyers nb ON b.item = nb.item GROUP BY 1, 2),
scores AS (
  SELECT person, other AS item, round(sum(similarity), 6) AS score
  FROM bought JOIN alike USING (item) GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY score DESC, item) AS position
  FROM scores ANTI JOIN bought USING (person, item) WHERE score > 0)
SELECT person AS customer_unique_id, CAST(position AS INTEGER) AS position, item AS product_id, score
FROM ranked WHERE position <= 10
