SELECT cart_id, user_id, created_ts AS created_at, status AS cart_status
FROM raw_carts
