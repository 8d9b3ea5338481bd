-- uses: wide
WITH bought AS (
  SELECT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, customer_unique_id AS person, order_id, price
  FROM wide WHERE seller_id IS NOT NULL),
firsts AS (SELECT seller_id, person, min(month) AS month FROM bought WHERE person IS NOT NULL GROUP BY 1, 2),
newcomers AS (SELECT seller_id, month, count(*) AS new_customers FROM firsts GROUP BY 1, 2),
months AS (
  SELECT seller_id, month, count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(price) AS DECIMAL(28,2)) AS sales, count(DISTINCT person) AS customers
  FROM bought GROUP BY 1, 2)
SELECT m.seller_id, m.month, m.orders, m.lines, m.sales, m.customers, coalesce(n.new_customers, 0) AS new_customers,
       CAST(m.sales - coalesce((SELECT b.sales FROM months b WHERE b.seller_id = m.seller_id AND b.month = m.month - INTERVAL 1 MONTH), 0) AS DECIMAL(28,2)) AS sales_change,
       1 + (SELECT count(*) FROM months o WHERE o.month = m.month AND o.sales > m.sales) AS sales_rank
FROM months m LEFT JOIN newcomers n ON n.seller_id = m.seller_id AND n.month = m.month
