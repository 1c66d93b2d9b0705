WITH acquired AS (
    SELECT channel_id, year_month, count(DISTINCT user_key) AS new_customers
    FROM fact_orders JOIN dim_date USING (date_key)
    SEMI JOIN (SELECT user_key, first_order_date::DATE AS full_date FROM dim_users) USING (user_key, full_date)
    GROUP BY ALL
), booked AS (
    SELECT channel_id, year_month, sum(spend_amount)::DECIMAL(28,2) AS spend FROM fact_channel_spend GROUP BY ALL
), points AS (
    SELECT *, ln(new_customers) AS y, ln(spend) AS x FROM acquired NATURAL JOIN booked WHERE spend > 0
)
SELECT channel_id, count(*) AS months, covar_pop(y, x) / var_pop(x) AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept,
       if(count(DISTINCT new_customers) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM points
GROUP BY channel_id
HAVING count(*) >= 3 AND count(DISTINCT spend) > 1
