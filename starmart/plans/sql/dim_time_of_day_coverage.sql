-- uses: dim_time_of_day
SELECT *,
       (SELECT count(DISTINCT cart_id) FROM raw_carts WHERE hour(created_ts) = hour_24) AS carts,
       (SELECT count(DISTINCT order_id) FROM raw_orders WHERE hour(order_ts) = hour_24) AS orders,
       (SELECT count(DISTINCT txn_id) FROM raw_transactions WHERE hour(txn_ts) = hour_24) AS attempts
FROM dim_time_of_day
