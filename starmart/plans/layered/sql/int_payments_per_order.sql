SELECT order_id, count(*) AS payment_attempts,
       count(*) FILTER (status = 'approved') AS approvals,
       count(*) FILTER (status = 'declined') AS declines,
       count(*) FILTER (status = 'refunded') AS refunds,
       coalesce(sum(amount) FILTER (status = 'approved'), 0) AS approved_amount,
       coalesce(sum(amount) FILTER (status = 'declined'), 0) AS declined_amount,
       min(txn_ts) AS first_attempt_at, max(txn_ts) AS last_attempt_at
FROM raw_transactions
GROUP BY order_id
