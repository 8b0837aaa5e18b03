SELECT DISTINCT txn_id, t.order_id, user_id, txn_ts, amount, payment_method, t.status,
       CASE WHEN payment_method IS NULL THEN 'no_method'
            WHEN t.status NOT IN ('approved', 'declined', 'refunded') THEN 'bad_status'
            WHEN o.order_id IS NULL THEN 'no_order'
            ELSE 'accepted' END AS outcome
FROM raw_transactions t
LEFT JOIN raw_orders o ON o.order_id = t.order_id
