-- uses: distinct_attempts
WITH histories AS (
    SELECT list(txn_status ORDER BY attempted_at, txn_id) AS statuses,
           list(coalesce(payment_method, 'unknown') ORDER BY attempted_at, txn_id) AS methods,
           list(decline_reason ORDER BY attempted_at, txn_id) AS reasons,
           list(amount ORDER BY attempted_at, txn_id) AS amounts,
           list_position(statuses, 'approved') AS recovery
    FROM distinct_attempts
    WHERE txn_status IN ('approved', 'declined')
    GROUP BY order_id
)
SELECT methods[1] AS payment_method, reasons[1] AS decline_reason, count(*) AS declined_orders,
       count(statuses[2]) AS retried_orders, count(recovery) AS recovered_orders,
       count(*) FILTER (methods[recovery] <> methods[1]) AS switched_orders,
       coalesce(sum(amounts[recovery]), 0) AS recovered_amount,
       max(coalesce(recovery - 1, len(statuses))) AS most_declines
FROM histories
WHERE statuses[1] = 'declined'
GROUP BY ALL
