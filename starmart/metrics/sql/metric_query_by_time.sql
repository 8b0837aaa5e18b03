-- uses: v_sales_line, v_payment_attempt, v_cart
WITH events AS (
    SELECT order_date AS activity_date, order_hour AS hour_no, order_id, net_revenue FROM v_sales_line WHERE is_paid = 1
    UNION ALL BY NAME
    SELECT attempt_date AS activity_date, attempt_hour AS hour_no, is_declined,
           attempt_amount * (is_approved + is_refund) AS cash
    FROM v_payment_attempt
    UNION ALL BY NAME
    SELECT cart_date AS activity_date, cart_hour AS hour_no, is_converted, abandoned_value FROM v_cart
)
SELECT activity_date, coalesce(hour_no, -1) AS hour_24, coalesce(sum(net_revenue), 0) AS net_revenue,
       count(DISTINCT order_id) AS orders, sum(net_revenue)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS aov,
       count(is_declined) AS attempts, avg(is_declined) AS decline_rate, count(is_declined) < 30 AS is_small_sample,
       coalesce(sum(cash), 0) AS settled_amount, count(is_converted) AS carts,
       avg(is_converted) AS cart_conversion_rate, coalesce(sum(abandoned_value), 0) AS abandoned_value
FROM events
GROUP BY activity_date, ROLLUP (hour_no)
