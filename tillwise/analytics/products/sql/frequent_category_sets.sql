WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, category_name FROM fact_order_items JOIN dim_products USING (product_key)
    WHERE category_name IS NOT NULL
), overall AS (
    SELECT count(DISTINCT order_id) AS n FROM baskets
), found(order_id, names) AS (
    SELECT order_id, [category_name] FROM baskets
    QUALIFY count(*) OVER (PARTITION BY category_name) >= (SELECT greatest(5, (n + 999) // 1000) FROM overall)
    UNION ALL
    SELECT f.order_id, list_append(names, category_name)
    FROM found f JOIN baskets b ON b.order_id = f.order_id AND category_name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, category_name) >= (SELECT greatest(5, (n + 999) // 1000) FROM overall)
)
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size, count(*) AS orders,
       count(*) / (SELECT n FROM overall) AS support
FROM found
GROUP BY names
