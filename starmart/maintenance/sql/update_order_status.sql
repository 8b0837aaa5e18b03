SELECT * REPLACE (
    CASE WHEN status = 'paid' AND order_id IN (SELECT order_id FROM raw_transactions WHERE status = 'refunded')
             THEN 'refunded'
         WHEN status = 'pending' AND order_ts < '2026-06-16' THEN 'cancelled'
         ELSE status END AS status)
FROM raw_orders
