PIVOT (
    SELECT channel_id, stage, count(DISTINCT session_id) AS n FROM fact_events
    WHERE stage IN ('session_start', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')
    GROUP BY ALL
)
ON stage IN ('session_start', 'product_view', 'add_to_cart', 'checkout_start', 'purchase') USING max(n)
