-- uses: distinct_attempts
SELECT order_id, count(*) AS payment_attempts, sum(is_declined)::BIGINT AS declines,
       sum(amount * (is_approved + is_refund)) AS settled_amount, min(attempted_at) AS first_attempt_at,
       max(attempted_at) AS last_attempt_at, last(txn_status ORDER BY attempted_at, txn_id) AS last_status
FROM distinct_attempts
GROUP BY order_id
