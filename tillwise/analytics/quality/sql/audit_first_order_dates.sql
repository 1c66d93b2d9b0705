SELECT user_key, bool_or(u.user_key IS NOT NULL) AS in_dimension, min(first_order_date)::DATE AS recorded_date,
       min(full_date) AS first_any_date,
       min(full_date) FILTER (order_status NOT IN ('canceled', 'unavailable')) AS first_valid_date
FROM dim_users u
FULL JOIN (SELECT * FROM fact_orders JOIN dim_date USING (date_key) WHERE user_key IS NOT NULL) USING (user_key)
GROUP BY 1
HAVING recorded_date IS DISTINCT FROM first_any_date OR recorded_date IS DISTINCT FROM first_valid_date
