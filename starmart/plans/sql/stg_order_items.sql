SELECT *, quantity * unit_price AS gross_amount, quantity * unit_price - discount_amt AS net_amount
FROM raw_order_items
