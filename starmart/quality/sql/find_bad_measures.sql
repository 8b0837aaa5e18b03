SELECT table_name, column_name, row_key, bad_value,
       CASE sign(bad_value) WHEN -1 THEN 'negative' WHEN 0 THEN 'zero' ELSE 'null' END AS problem, count(*) AS copies
FROM (SELECT 'raw_products' AS table_name, product_id::VARCHAR AS row_key,
             unnest(['list_price', 'unit_cost']) AS column_name, unnest([list_price, unit_cost]) AS bad_value
      FROM raw_products
      UNION ALL
      SELECT 'raw_cart_items', cart_id || '|' || product_id, 'quantity', quantity FROM raw_cart_items
      UNION ALL
      SELECT 'raw_order_items', order_id || '|' || line_no, unnest(['quantity', 'unit_price', 'discount_amt']),
             unnest([quantity, unit_price, discount_amt])
      FROM raw_order_items)
WHERE bad_value IS NULL OR bad_value < 0 OR bad_value = 0 AND column_name IN ('list_price', 'quantity')
GROUP BY ALL
