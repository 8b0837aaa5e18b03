SELECT *
FROM raw_order_items
WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE status = 'cancelled')
  AND (discount_amt IS NULL OR discount_amt <= quantity * unit_price)
