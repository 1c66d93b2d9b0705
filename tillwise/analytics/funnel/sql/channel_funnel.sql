SELECT channel_name, starts AS sessions, bought AS purchases,
       ((20000 * bought + starts) // nullif(2 * starts, 0) * 0.01)::DECIMAL(18,2) AS overall_conversion_pct,
       ((20000 * carts + starts) // nullif(2 * starts, 0) * 0.01)::DECIMAL(18,2) AS view_to_cart_pct,
       ((20000 * bought + checkouts) // nullif(2 * checkouts, 0) * 0.01)::DECIMAL(18,2) AS checkout_to_purchase_pct
FROM (
    SELECT channel_name,
           max(if(stage = 'session_start', n, NULL)) AS starts,
           max(if(stage = 'add_to_cart', n, NULL)) AS carts,
           max(if(stage = 'checkout_start', n, NULL)) AS checkouts,
           max(if(stage = 'purchase', n, NULL)) AS bought
    FROM (
        SELECT channel_name, stage, stage_order, count(DISTINCT session_id) AS n
        FROM fact_events JOIN dim_marketing_channel USING (channel_id)
        GROUP BY ALL
    )
    GROUP BY ALL
)
ORDER BY overall_conversion_pct DESC NULLS FIRST, channel_name
