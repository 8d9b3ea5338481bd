SELECT p.product_id, p.product_category_name, c.product_category_name_english
FROM catalog_products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
