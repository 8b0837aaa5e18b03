SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'raw_users', 'user_id', 'unique', count(user_id)
        FROM (SELECT user_id FROM raw_users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_users', 'user_id', 'not_null', count(*) - count(user_id) FROM raw_users
    UNION ALL SELECT 'raw_users', 'email', 'unique', count(email)
        FROM (SELECT email FROM raw_users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_users', 'email', 'not_null', count(*) - count(email) FROM raw_users
    UNION ALL SELECT 'raw_merchants', 'merchant_id', 'unique', count(merchant_id)
        FROM (SELECT merchant_id FROM raw_merchants GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_merchants', 'merchant_id', 'not_null', count(*) - count(merchant_id) FROM raw_merchants
    UNION ALL SELECT 'raw_products', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM raw_products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_products', 'product_id', 'not_null', count(*) - count(product_id) FROM raw_products
    UNION ALL SELECT 'raw_carts', 'cart_id', 'unique', count(cart_id)
        FROM (SELECT cart_id FROM raw_carts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_carts', 'cart_id', 'not_null', count(*) - count(cart_id) FROM raw_carts
    UNION ALL SELECT 'raw_orders', 'order_id', 'unique', count(order_id)
        FROM (SELECT order_id FROM raw_orders GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_orders', 'order_id', 'not_null', count(*) - count(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_transactions', 'txn_id', 'unique', count(txn_id)
        FROM (SELECT txn_id FROM raw_transactions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_transactions', 'txn_id', 'not_null', count(*) - count(txn_id) FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'psp_ref', 'unique', count(psp_ref)
        FROM (SELECT psp_ref FROM raw_transactions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'raw_products', 'merchant_id', 'not_null', count(*) - count(merchant_id) FROM raw_products
    UNION ALL SELECT 'raw_products', 'merchant_id', 'relationships', count(merchant_id)
        FROM raw_products ANTI JOIN raw_merchants USING (merchant_id)
    UNION ALL SELECT 'raw_orders', 'user_id', 'not_null', count(*) - count(user_id) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'user_id', 'relationships', count(user_id)
        FROM raw_orders ANTI JOIN raw_users USING (user_id)
) AS checks(table_name, column_name, check_type, failing_rows)
