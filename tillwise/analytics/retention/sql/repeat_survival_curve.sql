WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), firsts AS (
    SELECT * RENAME (order_date AS first_order_date), lead(order_date) OVER history AS second_order_date,
           max(order_date) OVER () - order_date AS days_observed
    FROM sales
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date, order_id)
    QUALIFY row_number() OVER history = 1
), durations AS (
    SELECT channel_id, coalesce(second_order_date - first_order_date, days_observed)::INT AS duration_days,
           count(second_order_date) AS repeated, count(*) FILTER (second_order_date IS NULL) AS censored
    FROM firsts GROUP BY ALL
), risks AS (
    SELECT *, sum(repeated + censored) OVER (PARTITION BY channel_id ORDER BY duration_days DESC)::BIGINT AS at_risk
    FROM durations
)
SELECT channel_id, duration_days, at_risk, repeated, censored,
       product(1 - repeated / at_risk) OVER (PARTITION BY channel_id ORDER BY duration_days) AS survival
FROM risks
