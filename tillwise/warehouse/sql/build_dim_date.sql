WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), needed AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS full_date, strftime(day, '%Y-%m') AS year_month
    FROM (
        SELECT unnest(generate_series(min(purchased_at)::DATE, max(purchased_at)::DATE, INTERVAL 1 DAY)) AS day
        FROM accepted
    )
)
SELECT * FROM needed ANTI JOIN dim_date USING (date_key)
