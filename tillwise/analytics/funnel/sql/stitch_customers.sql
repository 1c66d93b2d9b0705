WITH owners AS (
    SELECT session_id, any_value(user_key) AS owner_key FROM fact_events
    GROUP BY session_id HAVING count(DISTINCT user_key) = 1
)
SELECT e.* REPLACE (coalesce(user_key, owner_key) AS user_key), e.user_key IS NULL AND owner_key IS NOT NULL AS stitched
FROM fact_events e LEFT JOIN owners USING (session_id)
