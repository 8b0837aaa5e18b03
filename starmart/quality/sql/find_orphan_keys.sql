SELECT child_table, column_name, 'raw_' || replace(column_name, '_id', 's') AS parent_table, missing_value,
       count(*) AS orphan_rows
FROM (SELECT 'raw_products', 'merchant_id', merchant_id FROM raw_products ANTI JOIN raw_merchants USING (merchant_id)
      UNION ALL SELECT 'raw_order_items', 'merchant_id', merchant_id
                FROM raw_order_items ANTI JOIN raw_merchants USING (merchant_id)
      UNION ALL SELECT 'raw_carts', 'user_id', user_id::VARCHAR FROM raw_carts ANTI JOIN raw_users USING (user_id)
      UNION ALL SELECT 'raw_orders', 'user_id', user_id::VARCHAR FROM raw_orders ANTI JOIN raw_users USING (user_id)
      UNION ALL SELECT 'raw_cart_items', 'product_id', product_id::VARCHAR
                FROM raw_cart_items ANTI JOIN raw_products USING (product_id)
      UNION ALL SELECT 'raw_order_items', 'product_id', product_id::VARCHAR
                FROM raw_order_items ANTI JOIN raw_products USING (product_id)
      UNION ALL SELECT 'raw_cart_items', 'cart_id', cart_id::VARCHAR
                FROM raw_cart_items ANTI JOIN raw_carts USING (cart_id)
      UNION ALL SELECT 'raw_orders', 'cart_id', cart_id::VARCHAR FROM raw_orders ANTI JOIN raw_carts USING (cart_id)
      UNION ALL SELECT 'raw_order_items', 'order_id', order_id::VARCHAR
                FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
      UNION ALL SELECT 'raw_transactions', 'order_id', order_id::VARCHAR
                FROM raw_transactions ANTI JOIN raw_orders USING (order_id)
     ) AS orphans(child_table, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
