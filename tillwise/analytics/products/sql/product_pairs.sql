WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS n
    FROM (SELECT DISTINCT order_id, product_key FROM fact_order_items WHERE product_key IS NOT NULL)
), pairs AS (
    SELECT x.product_key AS a, y.product_key AS b, x.n AS n_a, y.n AS n_b, count(*) AS together
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_key < y.product_key
    GROUP BY ALL HAVING together >= 2
)
SELECT a AS product_a, b AS product_b, together AS orders_together,
       together / n_a AS confidence_a_to_b, together / n_b AS confidence_b_to_a,
       together * (SELECT count(DISTINCT order_id) FROM baskets) / (n_a * n_b) AS lift
FROM pairs
