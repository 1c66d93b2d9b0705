WITH sold AS (
    SELECT product_key, sum(price)::DECIMAL(28,2) AS revenue FROM fact_order_items
    WHERE product_key IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS product_rank, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS overall
    FROM sold
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
SELECT product_key, revenue, product_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * overall THEN 'A'
            WHEN so_far - revenue < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
