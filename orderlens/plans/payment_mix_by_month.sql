-- uses: typed
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, p.payment_type,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS value
FROM (SELECT DISTINCT * FROM order_payments) p JOIN typed o ON p.order_id = o.order_id
GROUP BY 1, 2
