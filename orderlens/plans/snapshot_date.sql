-- uses: typed
SELECT max(order_purchase_timestamp) AS snapshot FROM typed
