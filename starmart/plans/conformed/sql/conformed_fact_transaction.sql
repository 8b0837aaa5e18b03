-- uses: distinct_attempts, dim_dates, conformed_dim_user, listed_methods
SELECT txn_id AS txn_sk, coalesce(d.conformed_date_key, -1) AS date_key, hour(attempted_at) AS time_key,
       coalesce(u.user_sk, -1) AS user_sk, coalesce(method_key, -1) AS payment_method_key, txn_id, order_id,
       amount, is_approved, is_declined, is_refund, approved_amount, declined_amount, decline_reason
FROM distinct_attempts
JOIN (SELECT DISTINCT order_id, user_id FROM raw_orders) o USING (order_id)
LEFT JOIN conformed_dim_user u ON u.user_id = o.user_id AND u.user_sk > 0
LEFT JOIN dim_dates d ON d.date_day = attempted_at::DATE
LEFT JOIN listed_methods ON code = payment_method
