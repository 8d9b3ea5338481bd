-- uses: wide
SELECT seller_id,
       coalesce(array_to_string(list_sort(list(DISTINCT product_category_name_english) FILTER (WHERE product_category_name_english IS NOT NULL)), ' '), '') AS text
FROM wide WHERE seller_id IS NOT NULL GROUP BY 1
