SELECT meant AS stage, count(DISTINCT session_id) FILTER (label = meant) AS sessions_counted,
       count(DISTINCT session_id) - sessions_counted AS sessions_hidden
FROM (SELECT session_id, stage AS label, lower(trim(stage, ' ')) AS meant FROM fact_events)
WHERE session_id IS NOT NULL
  AND meant IN ('session_start', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')
GROUP BY meant
