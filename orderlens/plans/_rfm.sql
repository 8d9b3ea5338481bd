-- uses: wide
-- RFM values and equal-rank quintile scores per customer.
rfm_base AS (
  SELECT customer_id,
         CAST(date_sub('day', max(order_purchase_timestamp), (SELECT max(order_purchase_timestamp) FROM wide)) AS BIGINT) AS recency,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(coalesce(sum(price), 0) AS DOUBLE) AS monetary
  FROM wide WHERE customer_id IS NOT NULL GROUP BY customer_id),
rfm_ranked AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency, customer_id) AS rr,
         row_number() OVER (ORDER BY frequency, customer_id) AS rf,
         row_number() OVER (ORDER BY monetary, customer_id) AS rm
  FROM rfm_base),
rfm AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rf - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rm - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM rfm_ranked),
rfm_seg AS (
  SELECT *, CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Royal'
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 3 THEN 'Loyal'
      WHEN r_score >= 4 AND f_score <= 2 AND m_score <= 2 THEN 'New'
      WHEN m_score >= 4 AND r_score >= 3 AND f_score >= 3 THEN 'Big Spender'
      WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
      ELSE 'Others' END AS segment
  FROM rfm)
