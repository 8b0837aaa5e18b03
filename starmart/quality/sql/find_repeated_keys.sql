SELECT table_name, key_name, key_value, count(*) AS n_records, count(DISTINCT whole_row) AS distinct_rows
FROM (SELECT 'raw_users', 'email', email, t::VARCHAR FROM raw_users t
      UNION ALL SELECT 'raw_products', 'sku', sku, t::VARCHAR FROM raw_products t
      UNION ALL SELECT 'raw_carts', 'cart_id', cart_id::VARCHAR, t::VARCHAR FROM raw_carts t
      UNION ALL SELECT 'raw_orders', 'order_id', order_id::VARCHAR, t::VARCHAR FROM raw_orders t
      UNION ALL SELECT 'raw_transactions', 'txn_id', txn_id::VARCHAR, t::VARCHAR FROM raw_transactions t
      UNION ALL SELECT 'raw_transactions', 'psp_ref', psp_ref, t::VARCHAR FROM raw_transactions t
      UNION ALL
      SELECT 'raw_cart_items', 'cart_id,product_id', cart_id || '|' || product_id, t::VARCHAR FROM raw_cart_items t
      UNION ALL
      SELECT 'raw_order_items', 'order_id,line_no', order_id || '|' || line_no, t::VARCHAR FROM raw_order_items t
     ) AS keyed(table_name, key_name, key_value, whole_row)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
