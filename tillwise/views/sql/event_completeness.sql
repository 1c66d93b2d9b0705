SELECT channel_id, count(*) AS events, count(session_id) AS with_session, count(stage_timestamp) AS with_time,
       count(user_key) AS signed_in
FROM fact_events GROUP BY ALL
