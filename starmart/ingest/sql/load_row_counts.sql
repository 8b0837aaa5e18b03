SELECT 'raw_users' AS table_name, count(*) AS row_count FROM raw_users
UNION ALL SELECT 'raw_merchants', count(*) FROM raw_merchants
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'raw_carts', count(*) FROM raw_carts
UNION ALL SELECT 'raw_cart_items', count(*) FROM raw_cart_items
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
