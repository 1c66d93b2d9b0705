SELECT product_key,
       (sign(n) * sign(d) * ((200 * abs(n) + abs(d)) // nullif(2 * abs(d), 0))::BIGINT * 0.01)::DECIMAL(18,2) AS mean_price
FROM (
    SELECT product_key, (100 * sum(price))::HUGEINT AS n, 100 * count(*) AS d FROM fact_order_items
    WHERE product_key IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
