-- uses: fct_carts, fct_order_items, fct_transactions, dim_dates
WITH events AS (
    SELECT date_key, cart_id, is_converted, cart_value, abandoned_value FROM fct_carts
    UNION ALL BY NAME
    SELECT date_key, order_id, net_amount, units FROM fct_order_items WHERE is_settled
    UNION ALL BY NAME
    SELECT date_key, txn_id, is_declined, declined_amount FROM fct_transactions
)
SELECT date_day AS activity_date, count(cart_id) AS carts_created, count(*) FILTER (is_converted) AS carts_converted,
       sum(cart_value) AS cart_value, sum(abandoned_value) AS abandoned_value,
       count(DISTINCT order_id) AS paid_orders, coalesce(sum(net_amount), 0) AS net_revenue,
       coalesce(sum(units), 0)::BIGINT AS units, count(txn_id) AS payment_attempts,
       count(*) FILTER (is_declined = 1) AS declines, coalesce(sum(declined_amount), 0) AS declined_amount
FROM events
JOIN dim_dates USING (date_key)
GROUP BY date_day
HAVING carts_created > 0
