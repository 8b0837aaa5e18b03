SELECT cart_id, product_id, quantity, added_ts AS added_at
FROM raw_cart_items
