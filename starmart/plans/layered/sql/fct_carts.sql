-- uses: int_cart_contents, dim_dates, dim_users, dim_merchants
WITH carts AS (
    SELECT c.*, o.order_id, date_diff('second', c.created_ts, o.order_ts) AS seconds
    FROM raw_carts c
    LEFT JOIN raw_orders o USING (cart_id)
)
SELECT md5(cart_id::VARCHAR) AS cart_sk, coalesce(d.date_key, '-1') AS date_key, hour(created_ts) AS time_key,
       coalesce(u.user_sk, '-1') AS user_sk, coalesce(m.merchant_sk, '-1') AS merchant_sk,
       cart_id, order_id, distinct_products, units, cart_value, order_id IS NOT NULL AS is_converted,
       if(is_converted, 0, cart_value) AS abandoned_value,
       sign(seconds) * ((abs(seconds) + 3) // 6) * 0.1 AS minutes_to_order
FROM carts
JOIN int_cart_contents USING (cart_id)
LEFT JOIN dim_users u USING (user_id)
LEFT JOIN dim_merchants m ON m.merchant_id = dominant_merchant_id
LEFT JOIN dim_dates d ON d.date_day = created_ts::DATE
