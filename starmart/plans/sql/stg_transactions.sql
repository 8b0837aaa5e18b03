SELECT txn_id, order_id, txn_ts AS attempted_at, amount, currency, payment_method, status AS txn_status,
       coalesce(decline_reason, 'none') AS decline_reason, psp_ref, landed_on,
       (status = 'approved')::INT AS is_approved,
       (status = 'declined')::INT AS is_declined,
       (status = 'refunded')::INT AS is_refund,
       amount * is_approved AS approved_amount,
       amount * is_declined AS declined_amount
FROM raw_transactions
