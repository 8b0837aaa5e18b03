-- uses: paid_lines, distinct_attempts
WITH revenue AS (
    SELECT order_id, sum(net) AS net FROM paid_lines GROUP BY order_id
), refunds AS (
    SELECT order_id, sum(amount) AS amount, min(attempted_at)::DATE AS first_on
    FROM distinct_attempts
    WHERE txn_status = 'refunded'
    GROUP BY order_id
)
SELECT order_ts::DATE AS order_date, ship_country, count(*) AS settled_orders, coalesce(sum(net), 0) AS net_revenue,
       count(first_on) AS refunded_orders, coalesce(-sum(amount), 0) AS refund_amount,
       coalesce(sum(first_on - order_ts::DATE), 0)::BIGINT AS refund_days
FROM (SELECT DISTINCT * FROM raw_orders)
LEFT JOIN revenue USING (order_id)
LEFT JOIN refunds USING (order_id)
WHERE status IN ('paid', 'refunded') AND order_ts::DATE BETWEEN '2026-03-01' AND '2026-09-30'
GROUP BY ALL
