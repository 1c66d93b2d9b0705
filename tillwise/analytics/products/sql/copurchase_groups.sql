WITH RECURSIVE baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS n
    FROM (SELECT DISTINCT order_id, product_key FROM fact_order_items WHERE product_key IS NOT NULL)
), pairs AS (
    SELECT x.product_key AS a, y.product_key AS b, x.n AS n_a, y.n AS n_b, count(*) AS together
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_key <> y.product_key
    GROUP BY ALL HAVING together >= 2
), reach(product_key, origin) AS (
    SELECT DISTINCT product_key, product_key FROM baskets
    UNION
    SELECT b, origin FROM reach JOIN pairs ON a = product_key
    WHERE 50 * together >= greatest(n_a, n_b) AND origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size
FROM (SELECT product_key, min(origin) AS group_key FROM reach GROUP BY ALL)
