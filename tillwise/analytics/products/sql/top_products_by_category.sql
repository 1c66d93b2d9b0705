WITH sold AS (
    SELECT category_name, product_key, count(*) AS line_count, sum(price)::DECIMAL(28,2) AS revenue
    FROM fact_order_items JOIN dim_products USING (product_key)
    WHERE price IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_key)::INT AS product_rank,
           (10000 * revenue)::HUGEINT AS n, (100 * sum(revenue) OVER (PARTITION BY category_name))::HUGEINT AS d
    FROM sold
)
SELECT category_name, product_rank, product_key, line_count, revenue,
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2)
           AS category_share_pct
FROM ranked
WHERE product_rank <= 10
