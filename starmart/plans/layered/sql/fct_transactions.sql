-- uses: stg_transactions, dim_dates, dim_users
SELECT md5(txn_id::VARCHAR) AS txn_sk, coalesce(d.date_key, '-1') AS date_key, hour(attempted_at) AS time_key,
       coalesce(u.user_sk, '-1') AS user_sk, coalesce(md5(payment_method), '-1') AS payment_method_sk,
       txn_id, order_id, amount AS attempt_amount, approved_amount, declined_amount,
       is_approved, is_declined, is_refund, decline_reason
FROM stg_transactions
JOIN raw_orders USING (order_id)
LEFT JOIN dim_users u USING (user_id)
LEFT JOIN dim_dates d ON d.date_day = attempted_at::DATE
