-- uses: conformed_fact_cart, conformed_days, dim_time_of_day
SELECT date_day AS cart_date, day_name AS cart_day_name, hour_24 AS cart_hour, daypart AS cart_daypart,
       merchant_id AS dominant_merchant_id, merchant_name AS dominant_merchant_name, user_id,
       acquisition_channel AS user_acquisition_channel, cart_id, order_id, items_count AS distinct_products,
       units_count AS units, cart_value, converted_flag AS is_converted, abandoned_value, minutes_to_order
FROM conformed_fact_cart
JOIN conformed_days USING (date_key)
JOIN dim_time_of_day USING (time_key)
JOIN conformed_dim_merchant USING (merchant_sk)
JOIN conformed_dim_user USING (user_sk)
