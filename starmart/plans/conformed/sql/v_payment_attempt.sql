-- uses: conformed_fact_transaction, conformed_days, dim_time_of_day
SELECT date_day AS attempt_date, day_name AS attempt_day_name, is_weekend, hour_24 AS attempt_hour,
       hour_label AS attempt_hour_label, daypart AS attempt_daypart, coalesce(code, 'unknown') AS payment_method,
       coalesce(label, 'Unknown') AS payment_method_label, coalesce(family, 'unknown') AS payment_method_family,
       user_id, country AS user_country, order_id, txn_id, amount AS attempt_amount, approved_amount,
       declined_amount, is_approved, is_declined, is_refund, decline_reason
FROM conformed_fact_transaction
JOIN conformed_days USING (date_key)
JOIN dim_time_of_day USING (time_key)
JOIN conformed_dim_user USING (user_sk)
LEFT JOIN listed_methods ON method_key = payment_method_key
