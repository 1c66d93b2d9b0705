WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), paid AS (
    SELECT order_id, sum(try_cast(payment_value AS DECIMAL(18,2)))::DECIMAL(18,2) AS payment
    FROM (SELECT DISTINCT * FROM raw_payments)
    WHERE regexp_full_match(payment_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    GROUP BY ALL
), loaded AS (
    SELECT DISTINCT order_id, user_key, channel_id, order_status, full_date AS order_date,
           total_payment_value AS payment
    FROM fact_orders JOIN dim_date USING (date_key)
), sides AS (
    SELECT 'before' AS side, * FROM loaded
    UNION ALL SELECT 'after', * FROM loaded ANTI JOIN accepted USING (order_id)
    UNION ALL SELECT 'after', order_id, user_key, channel_id, order_status, purchased_at::DATE, payment
    FROM accepted LEFT JOIN paid USING (order_id)
), sales AS (
    SELECT *, row_number() OVER history AS number, order_date - first_value(order_date) OVER history AS age
    FROM sides WHERE order_status NOT IN ('canceled', 'unavailable')
    WINDOW history AS (PARTITION BY side, user_key ORDER BY order_date, order_id)
), customers AS (
    SELECT side, user_key, max(channel_id) FILTER (number = 1) AS channel_id, min(order_date) AS first_order_date,
           date_trunc('month', min(order_date))::DATE AS cohort_month,
           max(order_date) FILTER (number = 2) AS second_order_date,
           (count(*) FILTER (number = 2 AND age <= 180))::INT AS is_repeat_180d,
           1 - is_repeat_180d AS is_churned_180d,
           (max(age) FILTER (number = 2))::INT AS days_to_second_order,
           count(user_key) FILTER (age <= 180) AS orders_180d,
           coalesce(sum(payment) FILTER (age <= 180 AND user_key IS NOT NULL), 0)::DECIMAL(28,2) AS revenue_180d,
           max(order_date) AS last_order_date
    FROM sales GROUP BY side, user_key
), earlier AS (
    SELECT * EXCLUDE (side) FROM customers WHERE side = 'before'
), later AS (
    SELECT * EXCLUDE (side) FROM customers WHERE side = 'after'
), judged AS (
    SELECT *, 'unchanged' AS action FROM (FROM later INTERSECT FROM earlier)
    UNION ALL
    SELECT d.*, if(e.first_order_date IS NULL, 'inserted', 'updated')
    FROM (FROM later EXCEPT FROM earlier) d LEFT JOIN earlier e ON d.user_key IS NOT DISTINCT FROM e.user_key
)
SELECT * EXCLUDE (action), max(last_order_date) OVER () - first_order_date >= 180 AS is_observed, action FROM judged
