SELECT cart_id, min(order_id) AS order_id, c.status = 'converted' AS is_converted, c.status AS cart_status
FROM raw_carts c
LEFT JOIN raw_orders USING (cart_id)
GROUP BY cart_id, c.status
HAVING is_converted = (count(order_id) = 0)
