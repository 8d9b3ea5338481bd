-- uses: wide
WITH months AS (
  SELECT CAST(unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT date_trunc('month', min(order_purchase_timestamp))::TIMESTAMP AS low,
               date_trunc('month', max(order_purchase_timestamp))::TIMESTAMP AS high FROM wide)),
known AS (
  SELECT m.month, w.customer_id, w.order_id, w.order_purchase_timestamp AS bought, w.price,
         max(w.order_purchase_timestamp) OVER (PARTITION BY m.month) AS snapshot
  FROM months m JOIN wide w ON w.order_purchase_timestamp < m.month + INTERVAL 1 MONTH),
base AS (
  SELECT month, customer_id, date_sub('day', max(bought), max(snapshot)) AS recency,
         count(DISTINCT order_id) AS frequency, CAST(coalesce(sum(price), 0) AS DOUBLE) AS monetary
  FROM known WHERE customer_id IS NOT NULL GROUP BY month, customer_id),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY month) AS n,
         row_number() OVER (PARTITION BY month ORDER BY recency, customer_id) AS rr,
         row_number() OVER (PARTITION BY month ORDER BY frequency, customer_id) AS rf,
         row_number() OVER (PARTITION BY month ORDER BY monetary, customer_id) AS rm
  FROM base),
scored AS (
  SELECT month, customer_id,
         6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS r,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rf - 1) + n - 2) // (n - 1)) END AS f,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (rm - 1) + n - 2) // (n - 1)) END AS m
  FROM ranked),
segments AS (
  SELECT month, customer_id, CASE
      WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Royal'
      WHEN r >= 4 AND f >= 4 AND m >= 3 THEN 'Loyal'
      WHEN r >= 4 AND f <= 2 AND m <= 2 THEN 'New'
      WHEN m >= 4 AND r >= 3 AND f >= 3 THEN 'Big Spender'
      WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk'
      ELSE 'Others' END AS segment
  FROM scored)
SELECT now.month, coalesce(past.segment, 'none') AS from_segment, now.segment AS to_segment,
       CAST(count(*) AS BIGINT) AS customers
FROM segments now
LEFT JOIN segments past ON past.customer_id = now.customer_id AND past.month = now.month - INTERVAL 1 MONTH
GROUP BY 1, 2, 3
