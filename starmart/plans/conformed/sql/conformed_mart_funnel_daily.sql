-- uses: v_cart, v_sales_line, v_payment_attempt
WITH events AS (
    SELECT cart_date AS activity_date, cart_id, is_converted, cart_value, abandoned_value FROM v_cart
    UNION ALL BY NAME
    SELECT order_date AS activity_date, order_id, net_revenue, units FROM v_sales_line WHERE is_paid = 1
    UNION ALL BY NAME
    SELECT attempt_date AS activity_date, txn_id, is_declined, declined_amount FROM v_payment_attempt
)
SELECT activity_date, count(cart_id) AS carts_created, sum(is_converted)::BIGINT AS carts_converted,
       sum(cart_value) AS cart_value, sum(abandoned_value) AS abandoned_value,
       count(DISTINCT order_id) AS paid_orders, coalesce(sum(net_revenue), 0) AS net_revenue,
       coalesce(sum(units), 0)::BIGINT AS units, count(txn_id) AS payment_attempts,
       count(*) FILTER (is_declined = 1) AS declines, coalesce(sum(declined_amount), 0) AS declined_amount
FROM events
GROUP BY activity_date
HAVING carts_created > 0
