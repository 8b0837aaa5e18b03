-- Each line of a known order once.
SELECT DISTINCT l.order_id, l.line_no, l.product_id, l.merchant_id, l.quantity, l.unit_price, l.landed_on,
       coalesce(l.discount_amt, 0) AS discount, l.quantity * l.unit_price - coalesce(l.discount_amt, 0) AS net,
       o.user_id, o.order_ts, o.order_ts::DATE AS order_date, o.ship_country,
       o.status IN ('paid', 'refunded') AS is_paid
FROM raw_order_items l
JOIN raw_orders o USING (order_id)
