SELECT user_key, date_trunc('month', first_order_date)::DATE AS cohort_month FROM dim_users
