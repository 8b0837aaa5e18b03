SELECT l.order_id, l.line_no, o.user_id, l.merchant_id, l.product_id, o.order_ts AS ordered_at,
       o.status IN ('paid', 'refunded') AS is_settled, l.quantity AS units, l.unit_price,
       units * l.unit_price AS gross_amount, l.discount_amt AS discount_amount,
       gross_amount - discount_amount AS net_amount,
       round(net_amount::DECIMAL(30,2) * m.commission_pct, 2) AS commission_amount,
       units * p.unit_cost AS cost_amount, net_amount - cost_amount AS margin_amount
FROM raw_order_items l
JOIN raw_orders o ON o.order_id = l.order_id
JOIN raw_products p ON p.product_id = l.product_id
JOIN raw_merchants m ON m.merchant_id = l.merchant_id
