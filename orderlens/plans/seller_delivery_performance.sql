-- uses: wide
WITH orders_of AS (
  SELECT DISTINCT seller_id, order_id, order_purchase_timestamp AS bought, order_estimated_delivery_date AS estimated,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(order_delivered_customer_date, '%d/%m/%Y %H:%M') END AS delivered
  FROM wide WHERE seller_id IS NOT NULL)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, CAST(count(delivered) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (CAST(delivered AS DATE) > CAST(estimated AS DATE)) AS BIGINT) AS late_orders,
       count(*) FILTER (CAST(delivered AS DATE) > CAST(estimated AS DATE)) / nullif(count(delivered), 0) AS late_share,
       avg(epoch(delivered) - epoch(bought)) / 86400 AS mean_delivery_days
FROM orders_of GROUP BY 1
