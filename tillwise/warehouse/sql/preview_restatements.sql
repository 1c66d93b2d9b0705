WITH accepted AS (
    SELECT * REPLACE (try_cast(purchased_at AS TIMESTAMP) AS purchased_at) FROM raw_orders r
    WHERE length(r.purchased_at) = 19 AND try_cast(r.purchased_at AS TIMESTAMP)::VARCHAR = r.purchased_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
), paid AS (
    SELECT order_id, sum(try_cast(payment_value AS DECIMAL(18,2)))::DECIMAL(18,2) AS total_payment_value
    FROM (SELECT DISTINCT * FROM raw_payments)
    WHERE regexp_full_match(payment_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    GROUP BY ALL
), placed AS (
    SELECT 'old' AS phase, * FROM fact_orders
    UNION SELECT 'new', * FROM fact_orders ANTI JOIN accepted USING (order_id)
    UNION SELECT 'new', order_id, user_key, channel_id, strftime(purchased_at, '%Y%m%d')::BIGINT, order_status,
                 total_payment_value
    FROM accepted LEFT JOIN paid USING (order_id)
), delivered_days AS (
    SELECT strftime(purchased_at, '%Y%m%d')::BIGINT AS date_key, purchased_at::DATE, strftime(purchased_at, '%Y-%m')
    FROM accepted
), dated AS (
    SELECT * FROM placed JOIN (
        SELECT unnest(['old', 'new']) AS phase, * FROM dim_date
        UNION SELECT 'new', * FROM delivered_days ANTI JOIN dim_date USING (date_key)
    ) USING (phase, date_key)
), first_days AS (
    SELECT phase, user_key, min(first_order_date)::DATE AS full_date FROM (
        SELECT unnest(['old', 'new']) AS phase, user_key, first_order_date FROM dim_users
        UNION ALL SELECT 'new', user_key, purchased_at FROM accepted
    ) GROUP BY ALL
), sales AS (
    SELECT *, max(full_date) OVER (PARTITION BY phase) AS last_day
    FROM dated WHERE order_status NOT IN ('canceled', 'unavailable')
), months AS (
    SELECT phase, year_month, count(*) AS orders, sum(total_payment_value) AS revenue,
           (100 * revenue)::HUGEINT AS cents, count(total_payment_value) AS priced,
           sign(cents) * ((2 * abs(cents) + priced) // nullif(2 * priced, 0)) AS aov_cents
    FROM sales GROUP BY phase, year_month
), trend AS (
    SELECT *, sum(aov_cents) OVER recent AS n, count(aov_cents) OVER recent AS d
    FROM months WINDOW recent AS (PARTITION BY phase ORDER BY year_month ROWS 2 PRECEDING)
), cohorts AS (
    SELECT phase, strftime(days[1], '%Y-%m') AS year_month, count(*) AS n,
           count(*) FILTER (days[2] - days[1] <= 180) AS kept
    FROM (SELECT phase, last_day, list_sort(list(full_date)) AS days FROM sales GROUP BY phase, last_day, user_key)
    WHERE days[1] + 180 <= last_day
    GROUP BY ALL
), figures AS (
    SELECT phase, 'aov_trend' AS report, year_month, NULL::BIGINT AS channel_id,
           unnest(['orders', 'revenue', 'aov', 'aov_3mo_moving_avg']) AS figure,
           unnest([100 * orders, cents, aov_cents, sign(n) * ((2 * abs(n) + d) // nullif(2 * d, 0))]) AS hundredths
    FROM trend
    UNION ALL
    SELECT phase, 'cohort_churn', year_month, NULL,
           unnest(['eligible_customers', 'churned_customers', 'repeat_customers', 'churn_rate_pct',
                   'repeat_rate_180d_pct']),
           unnest([100 * n, 100 * (n - kept), 100 * kept, (20000 * (n - kept) + n) // (2 * n),
                   (20000 * kept + n) // (2 * n)])
    FROM cohorts
    UNION ALL
    SELECT phase, 'cac_by_channel_month', year_month, channel_id, 'new_customers', 100 * count(DISTINCT user_key)
    FROM dated SEMI JOIN first_days USING (phase, user_key, full_date) GROUP BY phase, year_month, channel_id
    UNION ALL
    SELECT phase, 'roas_by_channel', NULL, channel_id, 'revenue', (100 * sum(total_payment_value))::HUGEINT
    FROM placed WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY phase, channel_id
)
SELECT report, year_month, channel_id, figure,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN min(phase) = 'new' THEN 'inserted' ELSE 'deleted' END AS change,
       ((max(hundredths) FILTER (phase = 'old'))::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS old_value,
       ((max(hundredths) FILTER (phase = 'new'))::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS new_value
FROM figures
GROUP BY report, year_month, channel_id, figure
HAVING old_value IS DISTINCT FROM new_value
