SELECT k.product_category_name, ko.name_ko
FROM (SELECT DISTINCT product_category_name FROM catalog_products WHERE product_category_name IS NOT NULL) k
LEFT JOIN category_ko ko ON k.product_category_name = ko.product_category_name
