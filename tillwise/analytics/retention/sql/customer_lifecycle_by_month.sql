WITH sales AS (
    SELECT DISTINCT o.*, full_date AS order_date, year_month
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
), pauses AS (
    SELECT order_date, order_date - lag(order_date) OVER history AS pause_before,
           lead(order_date) OVER history - order_date AS pause_after
    FROM (SELECT DISTINCT user_key, order_date FROM sales)
    WINDOW history AS (PARTITION BY user_key ORDER BY order_date)
), turns(day, turn) AS (
    SELECT order_date, 'new' FROM pauses WHERE pause_before IS NULL
    UNION ALL
    SELECT order_date, 'back' FROM pauses WHERE pause_before > 180
    UNION ALL
    SELECT order_date + 181, 'lapsed' FROM pauses
    WHERE coalesce(pause_after > 180, true) AND order_date + 181 <= (SELECT max(order_date) FROM sales)
    UNION ALL
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE, 'none' FROM sales
), months AS (
    SELECT date_trunc('month', day)::DATE AS month_start,
           count(*) FILTER (turn = 'new') AS new_customers,
           count(*) FILTER (turn = 'lapsed') AS lapsed_customers,
           count(*) FILTER (turn = 'back') AS won_back_customers
    FROM turns GROUP BY month_start
)
SELECT *, sum(new_customers + won_back_customers - lapsed_customers) OVER (ORDER BY month_start)::BIGINT
           AS active_customers
FROM months
