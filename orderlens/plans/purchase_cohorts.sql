-- uses: wide
WITH bought AS (
  SELECT customer_unique_id AS person, price, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM wide WHERE customer_unique_id IS NOT NULL),
firsts AS (SELECT person, min(month) AS cohort FROM bought GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS everyone FROM firsts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       CAST(count(DISTINCT person) AS BIGINT) AS persons, count(DISTINCT person) / any_value(everyone) AS share,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS sales
FROM bought JOIN firsts USING (person) JOIN sizes USING (cohort) GROUP BY 1, 2
