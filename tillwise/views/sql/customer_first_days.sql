SELECT user_key, first_order_date::DATE AS first_day FROM dim_users
