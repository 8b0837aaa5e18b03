SELECT order_id, user_id, cart_id, order_ts AS ordered_at, status AS order_status, ship_country, currency,
       status IN ('paid', 'refunded') AS is_settled
FROM raw_orders
