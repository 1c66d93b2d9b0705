SELECT stage, count(*) AS events FROM fact_events GROUP BY ALL
