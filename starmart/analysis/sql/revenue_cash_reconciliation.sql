-- uses: paid_lines, distinct_attempts
WITH amounts AS (
    SELECT order_id,
           (SELECT coalesce(sum(net), 0) FROM paid_lines l WHERE l.order_id = ids.order_id) AS booked_revenue,
           (SELECT coalesce(sum(amount * is_approved), 0) FROM distinct_attempts t WHERE t.order_id = ids.order_id)
               AS approved_amount,
           (SELECT coalesce(sum(amount * is_refund), 0) FROM distinct_attempts t WHERE t.order_id = ids.order_id)
               AS refunded_amount
    FROM (SELECT order_id FROM raw_orders
          UNION SELECT order_id FROM raw_order_items
          UNION SELECT order_id FROM raw_transactions) ids
)
SELECT *, approved_amount + refunded_amount AS settled_amount, settled_amount - booked_revenue AS difference,
       CASE WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'no_order'
            WHEN approved_amount > booked_revenue + 0.01 THEN 'overpaid'
            WHEN approved_amount < booked_revenue - 0.01 THEN 'underpaid'
            WHEN refunded_amount <> 0 THEN 'refunded'
            ELSE 'matched' END AS verdict
FROM amounts
