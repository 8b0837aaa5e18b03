SELECT c.cart_id, c.user_id, created_ts, order_id, order_ts, order_id IS NOT NULL AS is_converted
FROM raw_carts c
LEFT JOIN raw_orders o ON o.cart_id = c.cart_id AND order_ts BETWEEN created_ts AND created_ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY c.cart_id ORDER BY order_ts, order_id) = 1
