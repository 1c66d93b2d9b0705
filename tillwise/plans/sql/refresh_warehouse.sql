WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), paid AS (
    SELECT order_id, sum(try_cast(payment_value AS DECIMAL(18,2)))::DECIMAL(18,2) AS total_payment_value
    FROM (SELECT DISTINCT * FROM raw_payments)
    WHERE regexp_full_match(payment_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    GROUP BY ALL
), merged AS (
    SELECT order_id, user_key, channel_id, strftime(purchased_at, '%Y%m%d')::BIGINT AS date_key, order_status,
           total_payment_value
    FROM accepted LEFT JOIN paid USING (order_id)
    UNION SELECT * FROM fact_orders ANTI JOIN accepted USING (order_id)
), needed AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS full_date, strftime(day, '%Y-%m') AS year_month
    FROM (
        SELECT unnest(generate_series(min(purchased_at)::DATE, max(purchased_at)::DATE, INTERVAL 1 DAY)) AS day
        FROM accepted
    )
), sales AS (
    SELECT *, min(full_date) OVER (PARTITION BY user_key) AS first_date, max(full_date) OVER () AS last_date
    FROM merged
    JOIN (SELECT * FROM dim_date UNION ALL SELECT * FROM needed ANTI JOIN dim_date USING (date_key)) USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), customers AS (
    SELECT user_key, first_date, count(*) AS orders, sum(total_payment_value) AS revenue
    FROM sales WHERE last_date - first_date >= 180 AND full_date - first_date <= 180
    GROUP BY ALL
)
SELECT date_trunc('month', first_date)::DATE AS cohort_month, count(*) AS eligible_customers,
       count(*) FILTER (orders > 1) AS repeat_customers,
       coalesce(sum(revenue) FILTER (user_key IS NOT NULL), 0)::DECIMAL(28,2) AS revenue_180d
FROM customers
GROUP BY cohort_month
