-- uses: wide
customer_totals AS (
  SELECT customer_id, max(order_purchase_timestamp) AS last_purchase, CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(coalesce(sum(price), 0) AS DOUBLE) AS monetary
  FROM wide WHERE customer_id IS NOT NULL GROUP BY 1)
