-- uses: stg_users, stg_merchants, stg_products, stg_carts, stg_cart_items, stg_orders
-- uses: stg_order_items, stg_transactions
SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_users', 'user_id', 'unique', count(user_id)
        FROM (SELECT user_id FROM stg_users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_users', 'user_id', 'not_null', count(*) - count(user_id) FROM stg_users
    UNION ALL SELECT 'stg_merchants', 'merchant_id', 'unique', count(merchant_id)
        FROM (SELECT merchant_id FROM stg_merchants GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_merchants', 'merchant_id', 'not_null', count(*) - count(merchant_id) FROM stg_merchants
    UNION ALL SELECT 'stg_products', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM stg_products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_products', 'product_id', 'not_null', count(*) - count(product_id) FROM stg_products
    UNION ALL SELECT 'stg_carts', 'cart_id', 'unique', count(cart_id)
        FROM (SELECT cart_id FROM stg_carts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_carts', 'cart_id', 'not_null', count(*) - count(cart_id) FROM stg_carts
    UNION ALL SELECT 'stg_orders', 'order_id', 'unique', count(order_id)
        FROM (SELECT order_id FROM stg_orders GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', count(*) - count(order_id) FROM stg_orders
    UNION ALL SELECT 'stg_transactions', 'txn_id', 'unique', count(txn_id)
        FROM (SELECT txn_id FROM stg_transactions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_transactions', 'txn_id', 'not_null', count(*) - count(txn_id) FROM stg_transactions
    UNION ALL SELECT 'stg_users', 'user_country', 'not_null', count(*) - count(user_country) FROM stg_users
    UNION ALL SELECT 'stg_merchants', 'merchant_tier', 'not_null', count(*) - count(merchant_tier) FROM stg_merchants
    UNION ALL SELECT 'stg_orders', 'ordered_at', 'not_null', count(*) - count(ordered_at) FROM stg_orders
    UNION ALL SELECT 'stg_merchants', 'merchant_tier', 'accepted_values', count(DISTINCT merchant_tier)
        FROM stg_merchants WHERE merchant_tier NOT IN ('bronze', 'silver', 'gold', 'platinum')
    UNION ALL SELECT 'stg_products', 'price_tier', 'accepted_values', count(DISTINCT price_tier)
        FROM stg_products WHERE price_tier NOT IN ('budget', 'mid', 'premium')
    UNION ALL SELECT 'stg_carts', 'cart_status', 'accepted_values', count(DISTINCT cart_status)
        FROM stg_carts WHERE cart_status NOT IN ('active', 'abandoned', 'converted')
    UNION ALL SELECT 'stg_transactions', 'txn_status', 'accepted_values', count(DISTINCT txn_status)
        FROM stg_transactions WHERE txn_status NOT IN ('approved', 'declined', 'refunded')
    UNION ALL SELECT 'stg_products', 'list_price', 'positive_value', count(*)
        FROM stg_products WHERE coalesce(list_price, 0) <= 0
    UNION ALL SELECT 'stg_cart_items', 'quantity', 'positive_value', count(*)
        FROM stg_cart_items WHERE coalesce(quantity, 0) <= 0
    UNION ALL SELECT 'stg_order_items', 'quantity', 'positive_value', count(*)
        FROM stg_order_items WHERE coalesce(quantity, 0) <= 0
    UNION ALL SELECT 'stg_cart_items', 'cart_id,product_id', 'unique_combination', count(*)
        FROM (SELECT cart_id, product_id FROM stg_cart_items GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_order_items', 'order_id,line_no', 'unique_combination', count(*)
        FROM (SELECT order_id, line_no FROM stg_order_items GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', count(order_id)
        FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
) AS checks(table_name, column_name, check_type, failing_rows)
