SELECT date_trunc('month', stage_timestamp)::DATE AS month_start, count(*) AS events FROM fact_events GROUP BY ALL
