SELECT product_key, coalesce(product_category_name_english, category_name) AS category_name,
       product_category_name IS NOT NULL AS translated
FROM dim_products LEFT JOIN category_translation ON category_name = product_category_name
