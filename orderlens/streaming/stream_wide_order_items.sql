-- uses: wide
SELECT order_id, order_item_id, customer_id, seller_id, product_id, price, freight_value, order_purchase_timestamp,
       product_category_name_english, order_purchase_year_month
FROM wide
